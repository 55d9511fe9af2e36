"""Data quality profiles and audits for the telemetry tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from faultsift.operators import audits, profiles
from faultsift.operators.columns import union_by_name
from faultsift.operators.logs import fill_missing_log_values
from faultsift.plans.logs import logs_clean
from faultsift.plans.metrics import read_steps
from faultsift.schemas import MEASURES
from faultsift.session import materialize
from faultsift.sources.tables import Location, read_table

__all__ = [
    "failure_signature_job",
    "dataset_profile",
    "episode_overlap",
    "missing_value_profile",
    "episode_label_audit",
    "episode_signal_summary",
    "mode_metric_profile",
    "mode_metric_correlations",
    "mode_metric_quartiles_approx",
    "breaker_state_audit",
    "derived_column_audit",
    "log_level_conformance",
    "db_queue_residuals",
    "tail_latency_episodes",
    "log_metric_agreement",
]

_DATASETS = {"metrics": "metric_samples", "logs": "log_lines", "spans": "trace_spans"}

log = logging.getLogger(__name__)


class DataQualityError(Exception):
    """Raised when labelled data lacks the statistical signature of its failure mode."""


def _with_dataset_name(dataset: str, df: DataFrame) -> DataFrame:
    return df.select(lit(dataset).alias("dataset"), "*")


def failure_signature_job(
    spark: SparkSession, data: Location, strict: bool = False
) -> DataFrame:
    """Validate rows labelled as latency spike or cache stampede against that failure's signature.

    Failed checks are logged as a warning, or raised as ``DataQualityError`` if ``strict``.
    """
    checks = materialize(
        audits.check_signatures(read_table(spark, data, "compact_metrics"))
    )
    failed_checks = checks.filter(col("outcome") == "failed").take(
        len(audits.SIGNATURE_CHECKS)
    )
    if failed_checks:
        summary = "Failed signature checks: " + "; ".join(
            f"{row.failure_mode} {row.check_name} is {row.observed}, bound {row.bound}"
            for row in failed_checks
        )
        if strict:
            raise DataQualityError(summary)
        log.warning(summary)
    return checks


def dataset_profile(spark: SparkSession, data: Location) -> DataFrame:
    """Profile the three raw tables: rows, episodes, labels and rows per episode."""
    return union_by_name(
        _with_dataset_name(
            dataset,
            profiles.profile_table(read_table(spark, data, table, spread=False)),
        )
        for dataset, table in _DATASETS.items()
    )


def episode_overlap(spark: SparkSession, data: Location) -> DataFrame:
    """Measure the data lost by keeping only episodes that have both metrics and logs."""
    return profiles.compute_episode_overlap(
        read_table(spark, data, "metric_samples", spread=False),
        read_table(spark, data, "log_lines", spread=False),
    )


def missing_value_profile(spark: SparkSession, data: Location) -> DataFrame:
    """Count missing and unparseable values in every column of the raw metrics and logs."""
    raw_dfs = {
        dataset: read_table(spark, data, _DATASETS[dataset]).drop("ingest_seq")
        for dataset in ("metrics", "logs")
    }
    return union_by_name(
        _with_dataset_name(name, profiles.profile_columns(df))
        for name, df in raw_dfs.items()
    )


def episode_label_audit(spark: SparkSession, data: Location) -> DataFrame:
    """Find mislabelled episodes by comparing the labels in their metrics, logs and ids."""
    lines = fill_missing_log_values(read_table(spark, data, "log_lines", spread=False))
    return audits.audit_labels(read_steps(spark, data), lines)


def episode_signal_summary(spark: SparkSession, data: Location) -> DataFrame:
    """Summarise metrics, logs and traces per episode, including episodes with a missing signal."""
    return profiles.summarize_signals(
        read_steps(spark, data, ["p99_latency", "error_rate"]),
        logs_clean(spark, data),
        read_table(spark, data, "trace_spans"),
    )


def mode_metric_profile(spark: SparkSession, data: Location) -> DataFrame:
    """Profile every measure per failure mode, to show what distinguishes each failure."""
    return profiles.profile_measures(read_steps(spark, data, MEASURES))


def mode_metric_correlations(spark: SparkSession, data: Location) -> DataFrame:
    """Correlate heap usage, GC pauses and cache misses with latency for each failure mode."""
    columns = [name for pair in profiles.CORRELATED_MEASURES for name in pair]
    return profiles.compute_measure_correlations(read_steps(spark, data, columns))


def mode_metric_quartiles_approx(spark: SparkSession, data: Location) -> DataFrame:
    """Estimate the quartiles of every measure per failure mode, within a small rank error."""
    return profiles.compute_measure_quartiles(read_steps(spark, data, MEASURES))


def breaker_state_audit(spark: SparkSession, data: Location) -> DataFrame:
    """Compare each service's reported circuit breaker state with the one its error rate implies."""
    columns = ["service", "circuit_breaker_state", "error_rate"]
    return audits.audit_breaker(read_steps(spark, data, columns))


def derived_column_audit(spark: SparkSession, data: Location) -> DataFrame:
    """Find steps whose cache hit rate or CPU saturation is inconsistent with its source column."""
    columns = ["cache_hit_rate", "cache_miss_rate", "cpu_saturation", "cpu_utilization"]
    return audits.audit_derived_columns(read_steps(spark, data, columns))


def log_level_conformance(spark: SparkSession, data: Location) -> DataFrame:
    """Measure how often each failure mode's logs have the expected level and exception type."""
    defaults = read_table(spark, data, "mode_defaults")
    return audits.audit_log_levels(logs_clean(spark, data), defaults)


def db_queue_residuals(spark: SparkSession, data: Location) -> DataFrame:
    """Compute the residual database latency after accounting for cache-miss load."""
    return audits.compute_queue_residuals(
        read_steps(spark, data, ["rps", "cache_miss_rate", "db_p99"])
    )


def tail_latency_episodes(spark: SparkSession, data: Location) -> DataFrame:
    """Find the episodes whose p99 latency exceeded five times the median, and when it did."""
    columns = ["p50_latency", "p99_latency", "gc_pause_p99"]
    return audits.find_latency_spikes(read_steps(spark, data, columns))


def log_metric_agreement(spark: SparkSession, data: Location) -> DataFrame:
    """Reconcile the p99 latency reported in log messages with the metric for the same step."""
    steps = read_steps(spark, data, ["p99_latency"])
    return audits.audit_quoted_latency(read_table(spark, data, "log_lines"), steps)
