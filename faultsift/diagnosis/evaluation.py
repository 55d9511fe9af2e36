"""Accuracy, per-class metrics and confusion matrices.

``count_outcomes`` is the only step that scans the diagnoses. Every report is derived from its
result, whose size depends only on the number of models and labels.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    log,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from faultsift.operators.columns import aggregate_and_unpivot
from faultsift.schemas import DOUBLE, INT, TEXT, schema_of
from faultsift.session import create_local_dataframe

TOP_FEATURES = 20

_MIN_PROBABILITY = 1e-15
_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")
_IS_SCORED = "failure_mode IS NOT NULL AND predicted_mode IS NOT NULL"
_IS_CORRECT = "failure_mode = predicted_mode"


def _count_episodes_where(condition: str) -> Column:
    return F.sum(when(expr(condition), col("episodes")).otherwise(0))


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def count_outcomes(diagnoses: DataFrame) -> DataFrame:
    """Count ``episodes`` per model, split, true label and predicted label."""
    grouped = diagnoses.groupBy("model", "split", "failure_mode", "predicted_mode")
    return grouped.agg(count("*").alias("episodes"))


def accuracy(outcomes: DataFrame) -> DataFrame:
    """Compute each model's scored row count and accuracy per split, and its unscored row count."""
    splits = ("train", "test")
    scored = {
        split: _count_episodes_where(f"split = '{split}' AND {_IS_SCORED}")
        for split in splits
    }
    correct = {
        split: _count_episodes_where(f"split = '{split}' AND {_IS_CORRECT}")
        for split in splits
    }
    return outcomes.groupBy("model").agg(
        *(scored[split].alias(f"{split}_rows") for split in splits),
        *(
            try_divide(correct[split], scored[split]).alias(f"{split}_accuracy")
            for split in splits
        ),
        _count_episodes_where(f"NOT ({_IS_SCORED})").alias("unscored_rows"),
    )


def compute_class_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute test-set precision, recall, F1 and support per model and label, with averages."""
    exploded_label = explode(array_distinct(array("failure_mode", "predicted_mode")))
    class_counts = (
        outcomes.filter(f"split = 'test' AND {_IS_SCORED}")
        .withColumn("label", exploded_label)
        .groupBy("model", "label")
        .agg(
            _count_episodes_where(_IS_CORRECT).alias("hits"),
            _count_episodes_where("label = predicted_mode").alias("predictions"),
            _count_episodes_where("label = failure_mode").alias("support"),
        )
    )
    support = col("support")
    class_metrics = class_counts.withColumns(
        {
            "kind": lit("class"),
            "precision_score": _safe_divide("hits", "predictions"),
            "recall_score": _safe_divide("hits", support),
            "f1_score": _safe_divide(2 * col("hits"), col("predictions") + support),
        }
    )
    average_fns = {
        "macro": avg,
        "weighted": lambda score: _safe_divide(
            F.sum(col(score) * support), F.sum(support)
        ),
        "accuracy": lambda _: _safe_divide(F.sum("hits"), F.sum(support)),
    }
    overall_metrics = aggregate_and_unpivot(
        class_metrics.groupBy("model"),
        (
            {
                "kind": lit(kind),
                "label": lit(""),
                **{score: average_fn(score) for score in _SCORE_COLUMNS},
                "support": F.sum(support),
            }
            for kind, average_fn in average_fns.items()
        ),
    )
    return class_metrics.select(*overall_metrics.columns).union(overall_metrics)


def compute_confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Compute each model's test-set confusion matrix over its true labels, including zero cells."""
    predictions = map_from_entries(collect_list(struct("predicted_mode", "episodes")))
    return (
        outcomes.filter(f"split = 'test' AND {_IS_SCORED}")
        .groupBy("model", col("failure_mode").alias("true_mode"))
        .agg(predictions.alias("predictions"))
        .withColumn(
            "classes", collect_list("true_mode").over(Window.partitionBy("model"))
        )
        .withColumn("predicted_mode", explode("classes"))
        .withColumn(
            "episodes", zeroifnull(try_element_at("predictions", "predicted_mode"))
        )
        .drop("predictions", "classes")
    )


def get_top_features(
    spark: SparkSession, importances: Mapping[str, float], top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return the most important features with their ``rank``, breaking ties by name."""
    top_names = sorted(importances, key=lambda name: (-importances[name], name))[:top_n]
    rows = ((rank, name, importances[name]) for rank, name in enumerate(top_names, 1))
    return create_local_dataframe(
        spark, rows, schema_of(rank=INT, feature=TEXT, importance=DOUBLE)
    )


def rank_candidates(scored: DataFrame, labels: list[str]) -> DataFrame:
    """Explode ``probabilities`` into a ranked row per episode and label, breaking ties by label."""

    def build_candidate(probability: Column, label: Column) -> Column:
        return struct((-probability).alias("doubt"), label.alias("label"))

    candidates = array_sort(zip_with("probabilities", lit(labels), build_candidate))
    return scored.select(
        "*", posexplode(candidates).alias("place", "candidate")
    ).select(
        "episode_id",
        col("candidate.label").alias("candidate_mode"),
        "split",
        "failure_mode",
        (-col("candidate.doubt")).alias("probability"),
        (col("place") + 1).alias("rank"),
    )


def log_loss(scored: DataFrame, labels: list[str]) -> DataFrame:
    """Compute mean log loss per split. Labels unknown to the model get ``_MIN_PROBABILITY``."""
    label_index = array_position(lit(labels), col("failure_mode")).cast("int") - 1
    probability = greatest(get("probabilities", label_index), lit(_MIN_PROBABILITY))
    return scored.groupBy("split").agg(avg(-log(probability)).alias("log_loss"))
