"""Checks that validate telemetry for internal consistency and against labels and system models."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    nullif,
    struct,
    upper,
    when,
)

from faultsift.functions.codes import (
    UNKNOWN_BREAKER_STATE,
    breaker_code,
    parse_episode_label,
    parse_episode_number,
    expected_breaker_code,
    severity,
)
from faultsift.functions.measures import (
    DB_MAX_LOAD,
    SPIKE_RATIO,
    db_load,
    expected_db_latency,
    tail_ratio,
)
from faultsift.functions.statistics import correlation, deviation, finite_or_null
from faultsift.functions.text import number, trim_whitespace
from faultsift.operators.columns import (
    aggregate_and_unpivot,
    with_pushdown_barrier,
    union_by_name,
)
from faultsift.operators.logs import clean_logs, extract_quoted_p99
from faultsift.operators.metrics import COMMON_COLUMN_MAP, STEP_KEY
from faultsift.schemas import BOOLEAN, DOUBLE, TEXT, schema_of
from faultsift.session import create_local_dataframe

# Maximum difference between a derived column and its formula that rounding can explain.
ROUNDING_TOLERANCE = 0.000125


class SignatureCheck(NamedTuple):
    """A check that a statistic of one label's rows is strictly above or below a threshold."""

    failure_mode: str
    check_name: str
    above: bool
    bound: float


# Expected metric signatures of latency spikes and cache stampedes.
SIGNATURE_CHECKS = (
    SignatureCheck("LATENCY_SPIKE", "heap_flat", above=False, bound=40.0),
    SignatureCheck("LATENCY_SPIKE", "tail_ratio", above=True, bound=SPIKE_RATIO),
    SignatureCheck("LATENCY_SPIKE", "heap_p99_corr", above=False, bound=0.4),
    SignatureCheck("LATENCY_SPIKE", "gc_p99_corr", above=True, bound=0.3),
    SignatureCheck("CACHE_STAMPEDE", "miss_floor", above=True, bound=0.8),
    SignatureCheck("CACHE_STAMPEDE", "miss_db_corr", above=True, bound=0.35),
    SignatureCheck("CACHE_STAMPEDE", "heap_flat", above=False, bound=40.0),
)


def check_signatures(compact_df: DataFrame) -> DataFrame:
    """Run ``SIGNATURE_CHECKS`` in one scan. Checks for labels with no rows are marked skipped."""
    finite_metrics = {name: finite_or_null(col(name)) for name in COMMON_COLUMN_MAP}
    labels = sorted({check.failure_mode for check in SIGNATURE_CHECKS})
    samples_df = compact_df.filter(col("failure_mode").isin(labels)).withColumns(
        finite_metrics
    )
    p99 = col("p99_latency_ms")
    miss_rate = col("cache_miss_rate")
    statistics = {
        "heap_flat": deviation("heap_mb"),
        "tail_ratio": F.max(tail_ratio(p99, "p50_latency_ms")),
        "heap_p99_corr": F.abs(correlation(col("heap_mb"), p99)),
        "gc_p99_corr": correlation(col("gc_pause_ms"), p99),
        "miss_floor": F.min(miss_rate),
        "miss_db_corr": correlation(miss_rate, col("db_p99_ms")),
    }
    observations_df = aggregate_and_unpivot(
        samples_df.groupBy("failure_mode"),
        (
            {"check_name": lit(name), "observed": value, "row_count": count("*")}
            for name, value in statistics.items()
        ),
    )
    checks_df = create_local_dataframe(
        compact_df.sparkSession,
        SIGNATURE_CHECKS,
        schema_of(failure_mode=TEXT, check_name=TEXT, above=BOOLEAN, bound=DOUBLE),
    )
    outcome = (
        when(col("row_count").isNull(), "skipped")
        .when(expr("IF(above, observed > bound, observed < bound)"), "passed")
        .otherwise("failed")
    )
    return checks_df.join(
        observations_df, ["failure_mode", "check_name"], "left"
    ).select(
        "failure_mode", "check_name", "observed", "bound", outcome.alias("outcome")
    )


def audit_labels(steps_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Compare each episode's label across its ID, cleaned steps and null-filled log lines."""
    label = col("failure_mode")
    step_labels_df = steps_df.groupBy("episode_id", label).agg(
        F.min("elapsed_s").alias("first_step")
    )
    log_labels_df = (
        logs_df.filter(col("episode_id") != "")
        .groupBy("episode_id", nullif(label, lit("")).alias("failure_mode"))
        .agg(F.min("ingest_seq").alias("first_line"))
    )
    labels_df = (
        union_by_name([step_labels_df, log_labels_df])
        .groupBy("episode_id", label)
        .agg(
            F.min("first_step").alias("first_step"),
            F.min("first_line").alias("first_line"),
        )
    )
    id_label = parse_episode_label("episode_id")
    return labels_df.groupBy("episode_id").agg(
        parse_episode_number("episode_id").alias("episode_no"),
        id_label.alias("id_label"),
        min_by(label, "first_step").alias("metric_label"),
        min_by(label, "first_line").alias("log_label"),
        count(label).cast("int").alias("label_count"),
        ((count(label) == 1) & F.max(label).eqNullSafe(id_label)).alias("consistent"),
    )


def audit_breaker(steps_df: DataFrame) -> DataFrame:
    """Count steps by service, reported breaker state and the state expected from the error rate."""
    reported = col("reported_code")
    expected = col("expected_code")
    return (
        steps_df.groupBy(
            coalesce("service", lit("")).alias("service"),
            breaker_code(col("circuit_breaker_state")).alias("reported_code"),
            expected_breaker_code(col("error_rate")).alias("expected_code"),
        )
        .agg(
            count("*").alias("step_count"),
            count_distinct("episode_id").alias("episodes"),
        )
        .withColumn(
            "agrees", (reported == expected) & (reported != UNKNOWN_BREAKER_STATE)
        )
    )


def audit_derived_columns(steps_df: DataFrame) -> DataFrame:
    """Return stored values that differ from their formula by more than ``ROUNDING_TOLERANCE``."""
    formulas = {
        "cache_hit_rate": 1 - col("cache_miss_rate"),
        "cpu_saturation": col("cpu_utilization") / 100,
    }
    pairs = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("stored_value"),
            formula.alias("derived_value"),
        )
        for name, formula in formulas.items()
    ]
    abs_diff = F.abs(col("stored_value") - col("derived_value"))
    return steps_df.select(*STEP_KEY, inline(array(*pairs))).filter(
        abs_diff > ROUNDING_TOLERANCE
    )


def audit_log_levels(logs_df: DataFrame, defaults_df: DataFrame) -> DataFrame:
    """Count the cleaned log lines that match each label's expected severity and exception type."""
    counts_df = logs_df.groupBy("failure_mode", "severity", "exception_type").count()
    expected_df = defaults_df.select(
        "failure_mode",
        severity(upper(trim_whitespace("log_level"))).alias("expected_severity"),
        coalesce("exception_type", lit("")).alias("expected_exception"),
    )
    has_default = count("expected_severity") > 0

    def count_lines_where(condition: str) -> Column:
        return coalesce(F.sum(when(expr(condition), col("count"))), lit(0))

    comparisons = {
        "level_matches": "severity = expected_severity",
        "above_level": "severity > expected_severity",
        "exception_matches": "exception_type = expected_exception",
    }
    return (
        counts_df.join(expected_df, "failure_mode", "full")
        .groupBy("failure_mode")
        .agg(
            has_default.alias("has_default"),
            count_lines_where("true").alias("line_count"),
            *(
                when(has_default, count_lines_where(condition)).alias(name)
                for name, condition in comparisons.items()
            ),
        )
    )


def compute_queue_residuals(steps_df: DataFrame) -> DataFrame:
    """Compare each episode's database latency with the latency expected from cache-miss load."""
    load = db_load(col("rps"), col("cache_miss_rate"))
    expected = expected_db_latency(load)
    residual = col("db_p99") - expected
    return (
        steps_df.dropna(subset=["rps", "cache_miss_rate", "db_p99"])
        .groupBy("episode_id")
        .agg(
            count("*").alias("step_count"),
            avg(load).alias("mean_load"),
            avg(expected).alias("mean_expected_ms"),
            avg(residual).alias("mean_residual_ms"),
            F.max(residual).alias("max_residual_ms"),
            count_if(load == DB_MAX_LOAD).alias("saturated_steps"),
        )
    )


def find_latency_spikes(steps_df: DataFrame) -> DataFrame:
    """Return episodes with a tail latency spike, including its start and peak times."""
    ratios_df = steps_df.withColumn("ratio", tail_ratio("p99_latency", "p50_latency"))
    is_spike = col("ratio") > SPIKE_RATIO
    peak_order = struct(-col("ratio"), "elapsed_s")
    return (
        ratios_df.filter(col("ratio").isNotNull())
        .groupBy("episode_id")
        .agg(
            count("*").alias("step_count"),
            count_if(is_spike).alias("spike_steps"),
            F.min(when(is_spike, col("elapsed_s"))).alias("first_spike_s"),
            F.max("ratio").alias("max_ratio"),
            min_by("elapsed_s", peak_order).alias("peak_elapsed_s"),
            min_by("gc_pause_p99", peak_order).alias("peak_gc_pause_ms"),
        )
        .filter(col("spike_steps") > 0)
    )


def audit_quoted_latency(raw_logs_df: DataFrame, steps_df: DataFrame) -> DataFrame:
    """Compare p99 latencies quoted in cleaned logs with the matching metric steps, per episode.

    Identical values are pre-aggregated per step, so a high log volume does not skew the join.
    """
    logs_df = clean_logs(raw_logs_df.filter(col("log_message").contains("p99=")))
    quoted_counts_df = (
        with_pushdown_barrier(logs_df, "quoted", extract_quoted_p99(col("log_message")))
        .filter("quoted IS NOT NULL AND episode_id != ''")
        .groupBy("episode_id", number("elapsed_s").alias("elapsed_s"), "quoted")
        .count()
    )
    abs_diff = F.abs(col("quoted") - col("p99_latency"))

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        quoted_counts_df.join(steps_df, list(STEP_KEY), "left")
        .groupBy("episode_id")
        .agg(
            F.sum("count").alias("quoting_lines"),
            count_lines_where(abs_diff.isNotNull()).alias("compared_lines"),
            count_lines_where(abs_diff > 1).alias("disagreeing_lines"),
            F.max(abs_diff).alias("max_difference_ms"),
        )
    )
