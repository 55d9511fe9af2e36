"""Queries that clean, parse, split and summarise the log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from faultsift.operators import logs
from faultsift.operators.log_features import (
    LEVEL_COUNTS,
    LOG_FEATURES,
    compute_log_features,
)
from faultsift.operators.matrix import with_log_features_or_zero
from faultsift.operators.metrics import get_episode_labels
from faultsift.operators.split import stratified_split
from faultsift.plans.metrics import read_steps
from faultsift.plans.reports import report_split
from faultsift.settings import DEFAULTS, Settings
from faultsift.sources.tables import Location, read_table
from faultsift.templates.matching import TemplateMatcher, match_lines
from faultsift.templates.store import load_optional_matcher, load_matcher

__all__ = [
    "logs_clean",
    "log_message_fields",
    "episode_log_features",
    "log_features_zero_filled",
    "episode_log_evidence",
    "episode_split",
]


def read_log_features(
    spark: SparkSession, data: Location, matcher: TemplateMatcher | None
) -> DataFrame:
    """Return the log features and duplicate count (``repeats``) for each episode.

    The label comes from the episode's first line, ordered by timestamp string.
    """
    lines = match_lines(logs.clean_logs(read_table(spark, data, "log_lines")), matcher)
    duplicate_count = F.sum("repeats").alias("repeats")
    return compute_log_features(
        lines, struct("timestamp", "ingest_seq"), also=[duplicate_count]
    )


def logs_clean(spark: SparkSession, data: Location) -> DataFrame:
    """Deduplicate log lines, normalise their fields and encode severity and exception type."""
    return logs.clean_logs(read_table(spark, data, "log_lines")).drop("repeats")


def log_message_fields(spark: SparkSession, data: Location) -> DataFrame:
    """Parse the ``name=value`` fields of all messages into rows with value and unit."""
    return logs.extract_message_fields(read_table(spark, data, "log_lines"))


def episode_log_features(spark: SparkSession, data: Location) -> DataFrame:
    """Aggregate each episode's logs into seven volume, severity, exception and novelty features."""
    episodes = read_log_features(spark, data, load_optional_matcher(spark, data))
    return episodes.select("episode_id", "failure_mode", *LOG_FEATURES)


def log_features_zero_filled(spark: SparkSession, data: Location) -> DataFrame:
    """Return log features and level counts for each episode with metrics, or 0 if it has no logs."""
    feature_columns = [*LOG_FEATURES, *LEVEL_COUNTS]
    filled_df = with_log_features_or_zero(
        get_episode_labels(read_steps(spark, data)),
        read_log_features(spark, data, load_optional_matcher(spark, data)),
        ["episode_id"],
        feature_columns,
    )
    has_logs = (col("log_count") > 0).alias("has_logs")
    return filled_df.select("episode_id", "failure_mode", has_logs, *feature_columns)


def episode_log_evidence(spark: SparkSession, data: Location) -> DataFrame:
    """List each episode's log lines and their templates in order, as evidence for a diagnosis."""
    return logs.build_log_evidence(logs_clean(spark, data), load_matcher(spark, data))


def episode_split(
    spark: SparkSession, data: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the episodes with logs 80/20 into train and test, stratified by label.

    Splitting by episode prevents an incident's lines from leaking across splits.
    """
    lines = logs.fill_missing_log_values(
        read_table(spark, data, "log_lines", spread=False)
    )
    episodes = stratified_split(logs.summarize_log_episodes(lines), settings)
    report_split(episodes)
    return episodes
