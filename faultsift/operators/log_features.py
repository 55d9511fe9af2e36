"""The seven log features, built from mergeable aggregates shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, expr, lit, min_by, zeroifnull

from faultsift.functions.codes import CRITICAL, ERROR, WARNING

# The log features, in classifier input order.
LOG_FEATURES = (
    "log_count",
    "log_max_severity",
    "log_critical_count",
    "log_has_exception",
    "log_has_novel_template",
    "log_exception_type_encoded",
    "log_severity_ratio",
)
LEVEL_COUNTS = ("error_count", "warning_count")

# Output column -> (SQL expression per cleaned, template-matched line, aggregate function).
_LOG_AGGREGATES = {
    "log_count": ("1L", F.sum),
    "log_max_severity": ("severity", F.max),
    "log_critical_count": (f"bigint(severity = {CRITICAL})", F.sum),
    "log_has_exception": ("int(exception_type != '')", F.max),
    "log_has_novel_template": ("int(is_novel)", F.max),
    "log_exception_type_encoded": ("exception_code", F.max),
    "error_count": (f"bigint(severity = {ERROR})", F.sum),
    "warning_count": (f"bigint(severity = {WARNING})", F.sum),
}


def build_log_aggregates() -> list[Column]:
    """Return aggregate expressions for cleaned log lines with an ``is_novel`` column."""
    return [
        agg_fn(expr(sql)).alias(name) for name, (sql, agg_fn) in _LOG_AGGREGATES.items()
    ]


def merge_log_aggregates() -> list[Column]:
    """Return expressions that merge partial aggregates from disjoint sets of log lines."""
    return [agg_fn(name).alias(name) for name, (_, agg_fn) in _LOG_AGGREGATES.items()]


def with_severity_ratio(aggregates_df: DataFrame) -> DataFrame:
    """Add ``log_severity_ratio``, the fraction of critical lines, rounded half-even."""
    critical_ratio = col("log_critical_count") / col("log_count")
    return aggregates_df.withColumn("log_severity_ratio", bround(critical_ratio, 6))


def compute_log_features(
    logs_df: DataFrame, label_order: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate cleaned, template-matched log lines into one row per episode.

    Each row has the label, the features, ``LEVEL_COUNTS`` and any extra aggregates in ``also``.
    The label comes from the episode's first line by ``label_order``.
    """
    label = min_by("failure_mode", label_order).alias("failure_mode")
    return with_severity_ratio(
        logs_df.groupBy("episode_id").agg(label, *build_log_aggregates(), *also)
    )


def flag_novel_episodes(episodes_df: DataFrame, novel_df: DataFrame) -> DataFrame:
    """Set ``log_has_novel_template`` to 1 for episodes in ``novel_df`` and 0 otherwise."""
    flags_df = novel_df.select("episode_id", lit(1).alias("_novel")).distinct()
    joined_df = episodes_df.join(flags_df, "episode_id", "left")
    return joined_df.withColumn("log_has_novel_template", zeroifnull("_novel")).drop(
        "_novel"
    )
