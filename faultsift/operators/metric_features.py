"""The 28 metric features, computed in one pass or incrementally from mergeable moments."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lower, min_by, zeroifnull

from faultsift.functions.statistics import deviation, slope


class Feature(NamedTuple):
    """A statistic of one metric column."""

    statistic: str
    source: str


# The metric features, in classifier input order.
METRIC_FEATURES = {
    "cpu_mean": Feature("mean", "cpu_utilization"),
    "cpu_max": Feature("max", "cpu_utilization"),
    "cpu_std": Feature("std", "cpu_utilization"),
    "cpu_slope": Feature("slope", "cpu_utilization"),
    "memory_mean": Feature("mean", "memory_utilization"),
    "memory_max": Feature("max", "memory_utilization"),
    "memory_growth_rate": Feature("slope", "memory_utilization"),
    "heap_mean": Feature("mean", "heap_mb"),
    "heap_max": Feature("max", "heap_mb"),
    "p50_mean": Feature("mean", "p50_latency"),
    "p95_mean": Feature("mean", "p95_latency"),
    "p99_mean": Feature("mean", "p99_latency"),
    "latency_std": Feature("std", "p99_latency"),
    "latency_slope": Feature("slope", "p99_latency"),
    "throughput_mean": Feature("mean", "rps"),
    "throughput_std": Feature("std", "rps"),
    "cache_hit_ratio": Feature("mean", "cache_hit_rate"),
    "cache_miss_ratio": Feature("mean", "cache_miss_rate"),
    "db_latency_mean": Feature("mean", "db_p99"),
    "db_connections_max": Feature("max", "active_connections"),
    "network_errors_mean": Feature("mean", "network_errors"),
    "error_rate_mean": Feature("mean", "error_rate"),
    "error_rate_max": Feature("max", "error_rate"),
    "gc_pause_mean": Feature("mean", "gc_pause_p99"),
    "gc_pause_max": Feature("max", "gc_pause_p99"),
    "disk_read_mean": Feature("mean", "disk_read_latency"),
    "disk_write_mean": Feature("mean", "disk_write_latency"),
    "cb_open_ratio": Feature("open_share", "circuit_breaker_state"),
}
FEATURE_SOURCES = tuple(
    dict.fromkeys(feature.source for feature in METRIC_FEATURES.values())
)

_BREAKER_COLUMN = "circuit_breaker_state"
_SLOPE_SOURCES = {
    source for statistic, source in METRIC_FEATURES.values() if statistic == "slope"
}
_MOMENT_COLUMNS = ("elapsed_s", *FEATURE_SOURCES)


def _is_open(state_column: str) -> Column:
    return lower(state_column).eqNullSafe("open").cast("double")


_AGGREGATES = {
    "mean": avg,
    "max": F.max,
    "std": deviation,
    "slope": lambda source: slope(source, "elapsed_s"),
    "open_share": lambda source: avg(_is_open(source)),
}

# SQL templates that compute the same statistics from a source column's moments.
_MOMENT_EXPRESSIONS = {
    "mean": "{0}.mean",
    "max": "{0}.high",
    "std": "IF({0}.low = {0}.high, 0D, sqrt(try_divide({0}.squares, {0}.n)))",
    "slope": """CASE WHEN elapsed_s.n < 2 THEN 0D
                     WHEN {0}.n < elapsed_s.n THEN NULL
                     WHEN {0}.low = {0}.high THEN 0D
                     ELSE try_divide({0}.trend, elapsed_s.squares) END""",
    "open_share": "{0}.mean",
}


def compute_metric_features(
    steps_df: DataFrame,
    keys: Sequence[str] = ("episode_id",),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate cleaned steps into one row per key.

    Each row has the earliest label, ``step_count``, the features and any aggregates in ``also``.
    """
    return steps_df.groupBy(*keys).agg(
        min_by("failure_mode", "elapsed_s").alias("failure_mode"),
        count("*").alias("step_count"),
        *(
            _AGGREGATES[statistic](source).alias(name)
            for name, (statistic, source) in METRIC_FEATURES.items()
        ),
        *also,
    )


def compute_episode_moments(steps_df: DataFrame) -> DataFrame:
    """Compute per-episode moments of cleaned steps, so later steps can be merged without a rescan.

    Each source column becomes a struct of ``n`` (count), ``low`` (min), ``high`` (max), ``mean``
    and ``squares`` (sum of squared deviations). Columns with a slope feature also get ``trend``
    (co-moment with elapsed time).
    """

    def build_moments(name: str) -> Column:
        trend = (
            f", regr_sxy({name}, elapsed_s) AS trend" if name in _SLOPE_SOURCES else ""
        )
        return expr(
            f"""struct(count({name}) AS n, min({name}) AS low, max({name}) AS high,
                       avg({name}) AS mean, var_pop({name}) * count({name}) AS squares {trend})"""
        ).alias(name)

    label = min_by("failure_mode", "elapsed_s").alias("failure_mode")
    numeric_df = steps_df.withColumn(_BREAKER_COLUMN, _is_open(_BREAKER_COLUMN))
    return numeric_df.groupBy("episode_id").agg(
        label, *map(build_moments, _MOMENT_COLUMNS)
    )


def merge_moments(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Merge each episode's new and stored moments, counting the new steps in ``added_steps``.

    Uses the pairwise update of Chan, Golub and LeVeque (1979) to avoid catastrophic cancellation.
    """

    def merge_column(name: str) -> Column:
        a, b = f"stored.{name}", f"new.{name}"
        delta = f"({b}.mean - {a}.mean)"
        weight = f"({b}.n / ({a}.n + {b}.n))"
        time_delta = "(new.elapsed_s.mean - stored.elapsed_s.mean)"
        trend = f", {a}.trend + {b}.trend + {delta} * {time_delta} * {a}.n * {weight} AS trend"
        return expr(
            f"""CASE WHEN nvl({b}.n, 0) = 0 THEN nvl({a}, {b}) WHEN nvl({a}.n, 0) = 0 THEN {b}
                ELSE struct(
                    {a}.n + {b}.n AS n,
                    least({a}.low, {b}.low) AS low,
                    greatest({a}.high, {b}.high) AS high,
                    {a}.mean + {delta} * {weight} AS mean,
                    {a}.squares + {b}.squares + {delta} * {delta} * {a}.n * {weight} AS squares
                    {trend if name in _SLOPE_SOURCES else ""}) END"""
        ).alias(name)

    label = expr(
        """IF(new.elapsed_s IS NULL OR stored.elapsed_s.low < new.elapsed_s.low,
              stored.failure_mode, new.failure_mode) AS failure_mode"""
    )
    added_steps = zeroifnull("new.elapsed_s.n").alias("added_steps")
    joined_df = new_df.alias("new").join(
        stored_df.alias("stored"), "episode_id", "full"
    )
    return joined_df.select(
        "episode_id", label, added_steps, *map(merge_column, _MOMENT_COLUMNS)
    )


def with_features_from_moments(moments_df: DataFrame) -> DataFrame:
    """Add ``step_count`` and the features from moments, matching ``compute_metric_features``."""
    features = {
        name: expr(_MOMENT_EXPRESSIONS[statistic].format(source))
        for name, (statistic, source) in METRIC_FEATURES.items()
    }
    return moments_df.withColumns({"step_count": col("elapsed_s.n"), **features})
