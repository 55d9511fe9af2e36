"""Queries that clean, standardise and summarise the metric samples."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from faultsift.operators import metrics
from faultsift.operators.metric_features import FEATURE_SOURCES, compute_metric_features
from faultsift.operators.split import with_label_code
from faultsift.schemas import MEASURES
from faultsift.session import materialize, resolve_output_folder
from faultsift.sources.exports import write_table
from faultsift.sources.tables import Location, read_table

__all__ = [
    "metrics_clean",
    "metrics_dropped_rows",
    "metrics_time_axis",
    "metrics_clip_and_round",
    "metric_feeds_union",
    "episode_metric_features",
    "label_codes",
]


def read_steps(
    spark: SparkSession, data: Location, columns: Sequence[str] = ()
) -> DataFrame:
    """Read and clean the metric samples, returning each step's key, label and given columns."""
    return metrics.clean_metrics(read_table(spark, data, "metric_samples"), columns)


def metrics_clean(
    spark: SparkSession, data: Location, observation: Observation | None = None
) -> DataFrame:
    """Cast the raw metrics, keep the first row per step and drop rows missing a key or label.

    Removed duplicates are counted as ``repeated_rows`` in the same pass. The count is reported to
    ``observation`` (which the CLI logs) if given, otherwise to the session's listeners.
    """
    samples = metrics.select_typed_samples(read_table(spark, data, "metric_samples"))
    duplicate_count = zeroifnull(F.sum("repeats")).alias("repeated_rows")
    observation_name = f"metrics_clean_{uuid.uuid4().hex}"
    steps = metrics.deduplicate_steps(samples, "ingest_seq").observe(
        observation or observation_name, duplicate_count
    )
    return metrics.filter_labelled_steps(steps)


def metrics_dropped_rows(spark: SparkSession, data: Location) -> DataFrame:
    """Report the raw rows dropped by cleaning, distinguishing harmless duplicates from conflicts."""
    return metrics.find_dropped_rows(read_table(spark, data, "metric_samples"))


def metrics_time_axis(spark: SparkSession, data: Location) -> DataFrame:
    """Normalise mixed-unit timestamps and compute each episode's clock drift."""
    return metrics.build_time_axis(read_table(spark, data, "metric_samples"))


def metrics_clip_and_round(spark: SparkSession, data: Location) -> DataFrame:
    """Clip each cleaned measure to its valid range and round it to its standard precision."""
    return metrics.clip_and_round(read_steps(spark, data, MEASURES))


def metric_feeds_union(
    spark: SparkSession, data: Location, out_dir: str | None = None
) -> DataFrame:
    """Union the wide and compact metric feeds and write the result to ``metric_feeds``."""
    union_df = metrics.union_feeds(
        read_table(spark, data, "metric_samples"),
        read_table(spark, data, "compact_metrics"),
    )
    return write_table(
        union_df, f"{resolve_output_folder(spark, out_dir, 'feeds')}/metric_feeds"
    )


def episode_metric_features(spark: SparkSession, data: Location) -> DataFrame:
    """Compute 28 features per episode: means, maxima, stddevs, trends and a circuit breaker ratio."""
    return compute_metric_features(read_steps(spark, data, FEATURE_SOURCES)).drop(
        "step_count"
    )


def label_codes(spark: SparkSession, data: Location) -> DataFrame:
    """Encode the label of each episode with metrics as its index in the sorted labels."""
    return with_label_code(
        materialize(metrics.get_episode_labels(read_steps(spark, data)))
    )
