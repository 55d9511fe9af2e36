"""The labelled feature matrix and its summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    floor,
    stddev_samp,
    when,
)

from faultsift.functions.statistics import QUARTILES
from faultsift.operators.log_features import LOG_FEATURES
from faultsift.operators.metric_features import METRIC_FEATURES
from faultsift.operators.ordered import assign_range_blocks, with_running_sums
from faultsift.schemas import INT, TEXT, schema_of
from faultsift.session import create_local_dataframe

FEATURES = (*METRIC_FEATURES, *LOG_FEATURES)

# Columns that identify or label a row. The episode ID contains the label and would leak it.
METADATA_COLUMNS = ("episode_id", "failure_mode", "split")


def check_feature_leakage(features: Sequence[str]) -> None:
    """Raise a ``ValueError`` if the features include metadata or ``_``-prefixed evidence."""
    leaked_columns = [
        name for name in features if name in METADATA_COLUMNS or name.startswith("_")
    ]
    if leaked_columns:
        raise ValueError(
            f"These columns must not be features: {', '.join(leaked_columns)}"
        )


def join_features(
    metric_features_df: DataFrame, log_features_df: DataFrame
) -> DataFrame:
    """Inner join labelled metric features with log features by episode, using the metric label."""
    labelled_df = metric_features_df.filter(col("failure_mode").isNotNull())
    joined_df = labelled_df.join(log_features_df.drop("failure_mode"), "episode_id")
    return joined_df.select("episode_id", "failure_mode", *FEATURES)


def with_log_features_or_zero(
    metrics_df: DataFrame,
    log_features_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Left join the log ``features`` onto ``metrics_df``, filling in 0 for rows with no logs."""
    joined_df = metrics_df.join(
        log_features_df.select(*keys, *features), list(keys), "left"
    )
    return joined_df.fillna(0, subset=list(features))


def summarize_features(matrix_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count, mean, sample standard deviation, min, max and exact quartiles.

    ``matrix_df`` should be materialized. Spark's exact ``percentile`` collects all of a feature's
    values in one task. To avoid that, distinct values are ranked in range-partitioned blocks and
    each quartile is interpolated between the values at the two nearest ranks.
    """
    numeric_df = matrix_df.select(*(col(name).cast("double") for name in features))
    values_df = numeric_df.unpivot([], list(features), "feature", "value").dropna()
    value = col("value")
    is_constant = (count("*") > 1) & (F.min(value) == F.max(value))
    moments_df = values_df.groupBy("feature").agg(
        count("*").alias("value_count"),
        avg(value).alias("mean_value"),
        when(is_constant, 0.0).otherwise(stddev_samp(value)).alias("std_value"),
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(when(col("values_so_far") > rank, value))

    def compute_quantile(probability: float) -> Column:
        rank = (col("value_count") - 1) * probability
        lower = get_value_at_rank(floor(rank))
        upper = get_value_at_rank(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    counts_df = assign_range_blocks(
        values_df.groupBy("feature", "value").count(), ["feature", "value"]
    )
    ranked_df = with_running_sums(
        counts_df, ["feature"], ["value"], {"values_so_far": col("count")}
    )
    summary_df = (
        ranked_df.join(broadcast(moments_df), "feature")
        .groupBy(*moments_df.columns)
        .agg(
            F.min(value).alias("min_value"),
            *(
                compute_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )
    feature_names_df = create_local_dataframe(
        matrix_df.sparkSession,
        enumerate(features, 1),
        schema_of(feature_no=INT, feature=TEXT),
    )
    return feature_names_df.join(summary_df, "feature", "left").fillna(
        0, subset=["value_count"]
    )
