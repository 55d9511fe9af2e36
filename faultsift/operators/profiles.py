"""Profiling statistics for the raw tables and for each measure by failure mode."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    lit,
    percentile_approx,
    regr_count,
    when,
)

from faultsift.functions.codes import ERROR
from faultsift.functions.statistics import (
    QUARTILES,
    SKETCH_ACCURACY,
    correlation,
    deviation,
)
from faultsift.functions.text import number, or_null
from faultsift.operators.columns import aggregate_and_unpivot, union_by_name
from faultsift.operators.spans import deduplicate_spans, has_failed
from faultsift.schemas import MEASURES, METRIC_NUMERIC_COLUMNS

# Pairs of measures that are correlated in some failure modes but not in others.
CORRELATED_MEASURES = (
    ("heap_mb", "p99_latency"),
    ("gc_pause_p99", "p99_latency"),
    ("cache_miss_rate", "db_p99"),
)


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def profile_table(raw_df: DataFrame) -> DataFrame:
    """Summarize row, episode and label counts and rows per episode in one row, using one scan."""
    keys_df = raw_df.select(
        *(or_null(name).alias(name) for name in ("episode_id", "failure_mode"))
    )
    counts = keys_df.groupingSets(
        [["episode_id"], ["failure_mode"]], *keys_df.columns
    ).agg((grouping("episode_id") == 0).alias("by_episode"), count("*").alias("size"))
    by_episode = col("by_episode")
    has_id = col("episode_id").isNotNull()
    episode_rows = when(has_id, col("size"))
    return counts.agg(
        _sum_or_zero(when(by_episode, col("size"))).alias("row_count"),
        _sum_or_zero(when(by_episode & ~has_id, col("size"))).alias(
            "rows_without_episode"
        ),
        count("episode_id").alias("episodes"),
        count("failure_mode").alias("modes"),
        F.min(episode_rows).alias("min_episode_rows"),
        avg(episode_rows).alias("mean_episode_rows"),
        F.max(episode_rows).alias("max_episode_rows"),
    )


def compute_episode_overlap(metrics: DataFrame, logs: DataFrame) -> DataFrame:
    """Count the episodes, and their raw rows, present in both tables or in only one."""
    episode_id = or_null("episode_id").alias("episode_id")
    tagged_df = union_by_name(
        raw_df.select(episode_id, lit(source).alias("side"))
        for source, raw_df in (("metrics", metrics), ("logs", logs))
    )
    episodes = (
        tagged_df.dropna()
        .groupBy("episode_id")
        .agg(
            count_if(col("side") == "metrics").alias("metric_rows"),
            count_if(col("side") == "logs").alias("log_rows"),
        )
    )
    in_metrics = col("metric_rows") > 0
    in_logs = col("log_rows") > 0
    conditions = {
        "both": in_metrics & in_logs,
        "metrics_only": ~in_logs,
        "logs_only": ~in_metrics,
    }
    return aggregate_and_unpivot(
        episodes.groupBy(),
        (
            {
                "presence": lit(presence),
                "episodes": count_if(condition),
                "episode_share": count_if(condition) / greatest(count("*"), lit(1)),
                "metric_rows": _sum_or_zero(when(condition, col("metric_rows"))),
                "log_rows": _sum_or_zero(when(condition, col("log_rows"))),
            }
            for presence, condition in conditions.items()
        ),
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count missing values in each raw column and unparseable values in the numeric ones."""

    def build_count_exprs(name: str) -> dict[str, Column]:
        present_count = count(or_null(name))
        parsed_count = (
            count(number(name)) if name in METRIC_NUMERIC_COLUMNS else present_count
        )
        return {
            "column_name": lit(name),
            "row_count": count("*"),
            "present": present_count,
            "readable": parsed_count,
        }

    return aggregate_and_unpivot(
        raw_df.groupBy(), map(build_count_exprs, raw_df.columns)
    ).select(
        "column_name",
        "row_count",
        (col("row_count") - col("present")).alias("missing_cells"),
        (col("present") - col("readable")).alias("unreadable_cells"),
        (col("readable") == col("row_count")).alias("complete"),
    )


def _unpivot_measures(steps: DataFrame) -> DataFrame:
    return steps.unpivot("failure_mode", list(MEASURES), "measure", "value")


def profile_measures(steps: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each measure per label."""
    return (
        _unpivot_measures(steps)
        .groupBy("failure_mode", "measure")
        .agg(
            count("value").alias("value_count"),
            avg("value").alias("mean_value"),
            deviation("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def compute_measure_quartiles(steps: DataFrame) -> DataFrame:
    """Compute approximate quartiles of each measure per label using mergeable sketches.

    Grouping by label alone keeps cardinality low enough to avoid sort-based aggregation.
    """
    percentiles = list(QUARTILES.values())
    agg_exprs = (
        {
            "measure": lit(name),
            "value_count": count(name),
            "estimates": percentile_approx(name, percentiles, SKETCH_ACCURACY),
        }
        for name in MEASURES
    )
    quartiles = {name: col("estimates")[index] for index, name in enumerate(QUARTILES)}
    estimates = aggregate_and_unpivot(steps.groupBy("failure_mode"), agg_exprs).filter(
        "value_count > 0"
    )
    return estimates.withColumns(quartiles).drop("estimates")


def compute_measure_correlations(
    steps: DataFrame, pairs: Iterable[tuple[str, str]] = CORRELATED_MEASURES
) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures per label."""
    return aggregate_and_unpivot(
        steps.groupBy("failure_mode"),
        (
            {
                "measure_x": lit(x),
                "measure_y": lit(y),
                "pair_count": regr_count(x, y),
                "correlation": correlation(col(x), col(y)),
            }
            for x, y in pairs
        ),
    )


def summarize_signals(
    steps: DataFrame, log_lines: DataFrame, spans: DataFrame
) -> DataFrame:
    """Summarize metrics, logs and traces per episode, pre-aggregating each before the union."""
    metric_stats = steps.groupBy("episode_id").agg(
        count("*").alias("metric_steps"),
        F.max("p99_latency").alias("p99_max"),
        F.max("error_rate").alias("error_rate_max"),
    )
    log_stats = log_lines.groupBy("episode_id").agg(
        count("*").alias("log_count"),
        count_if(col("severity") >= ERROR).alias("severe_lines"),
    )
    episode_id = or_null("episode_id").alias("episode_id")
    trace_stats = (
        deduplicate_spans(spans, episode_id, has_failed().alias("failed"))
        .groupBy("episode_id", "trace_id")
        .agg(count("*").alias("spans"), bool_or("failed").alias("failed"))
        .groupBy("episode_id")
        .agg(
            F.sum("spans").alias("span_count"),
            count("*").alias("traces"),
            count_if("failed").alias("failed_traces"),
        )
    )
    signals = union_by_name([metric_stats, log_stats, trace_stats]).filter(
        col("episode_id") != ""
    )
    return signals.groupBy("episode_id").agg(
        *(
            (F.max(name) if name.endswith("_max") else _sum_or_zero(name)).alias(name)
            for name in signals.columns[1:]
        )
    )
