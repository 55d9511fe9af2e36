"""Jobs that build, split, validate and write feature matrices."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from faultsift.functions.codes import exception_code, severity
from faultsift.operators.cycles import stored_cycle_vectors
from faultsift.operators.log_features import (
    LOG_FEATURES,
    compute_log_features,
    flag_novel_episodes,
)
from faultsift.operators.logs import clean_logs, get_non_blank_lines
from faultsift.operators.matrix import (
    FEATURES,
    METADATA_COLUMNS,
    check_feature_leakage,
    join_features,
    summarize_features,
)
from faultsift.operators.metric_features import FEATURE_SOURCES, compute_metric_features
from faultsift.operators.metrics import (
    get_episode_labels,
    deduplicate_steps,
    select_typed_samples,
)
from faultsift.operators.split import (
    compute_class_balance,
    compute_split_leakage,
    stratified_split,
)
from faultsift.plans.ingest import load_logs
from faultsift.plans.logs import episode_split, read_log_features
from faultsift.plans.metrics import read_steps
from faultsift.plans.reports import report_duplicates, report_split
from faultsift.plans.templates import train_and_publish_model
from faultsift.session import materialize, resolve_output_folder, run_concurrently
from faultsift.settings import DEFAULTS, Settings
from faultsift.sources import files
from faultsift.sources.exports import (
    verify_matrices,
    write_csv,
    write_matrices,
    write_table,
)
from faultsift.sources.tables import Location, find_table, read_table
from faultsift.templates.matching import TemplateMatcher, match_lines
from faultsift.templates.mining import find_episodes_with_unseen_signatures
from faultsift.templates.store import STORE_NAME, TemplateStore, load_optional_matcher

__all__ = [
    "feature_matrix_job",
    "log_matrix_job",
    "retrain_and_rebuild_job",
    "raw_log_workflow_job",
    "split_class_balance",
    "split_leakage_audit",
    "feature_summary_stats",
    "cycle_feature_backfill",
]

# Input name for a ``matrix.parquet`` written by ``feature_matrix_job``, used to fit classifiers.
STORED_MATRIX = "stored_matrix"

# Feature columns written by ``raw_log_workflow_job``.
WORKFLOW_FEATURES = (
    "log_count",
    "log_max_severity",
    "log_critical_count",
    "error_count",
    "warning_count",
    "log_has_exception",
    "log_has_novel_template",
)

log = logging.getLogger(__name__)


def _build_episode_features(
    spark: SparkSession, data: Location, matcher: TemplateMatcher | None
) -> list[DataFrame]:
    """Return the metric and log feature DataFrames, each with duplicate counts (``repeats``).

    Each raw table is scanned once; downstream operations work on one row per episode. An
    episode's unlabelled steps are aggregated into a separate row, used only to count duplicates.
    """
    samples = select_typed_samples(
        read_table(spark, data, "metric_samples"), FEATURE_SOURCES
    )
    steps = deduplicate_steps(samples, "ingest_seq").withColumn(
        "unlabelled", isnull("failure_mode")
    )
    duplicate_count = F.sum("repeats").alias("repeats")
    metric_features_df = compute_metric_features(
        steps, ["episode_id", "unlabelled"], also=[duplicate_count]
    )
    return [metric_features_df, read_log_features(spark, data, matcher)]


def _materialize_all(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def _count_leaked_episodes(matrix: DataFrame, data: Location) -> int | None:
    """Count the test episodes in the template model's training set, or None if it is unknown."""
    path = find_table(matrix.sparkSession, data, STORE_NAME)
    training_episodes = (
        TemplateStore(matrix.sparkSession, path).trained_on() if path else None
    )
    if training_episodes is None:
        return None
    leaked_count = (
        matrix.filter("split = 'test'")
        .join(training_episodes, "episode_id", "semi")
        .count()
    )
    if leaked_count:
        log.warning(
            "Templates were learned from %d test episodes; retrain and rebuild.",
            leaked_count,
        )
    return leaked_count


def _report_duplicates_by_table(
    metric_features_df: DataFrame, log_features_df: DataFrame
) -> dict[str, int]:
    features_by_table = {
        "metric_samples": metric_features_df,
        "log_lines": log_features_df,
    }
    return {
        table: report_duplicates(table, df) for table, df in features_by_table.items()
    }


def feature_matrix(
    spark: SparkSession, data: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the ``stored_matrix`` input if present, else build and materialize the feature matrix."""
    if path := find_table(spark, data, STORED_MATRIX):
        return spark.read.parquet(path).select(*METADATA_COLUMNS, *FEATURES)
    feature_dfs = _build_episode_features(
        spark, data, load_optional_matcher(spark, data)
    )
    return stratified_split(join_features(*feature_dfs), settings)


def compute_matrix_split(
    spark: SparkSession, data: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the episodes, labels and split of ``feature_matrix``, reading only the key columns."""
    log_episodes = (
        read_table(spark, data, "log_lines", spread=False)
        .select("episode_id")
        .distinct()
    )
    metric_episodes = get_episode_labels(read_steps(spark, data))
    return stratified_split(
        metric_episodes.join(log_episodes, "episode_id", "semi"), settings
    )


def _with_novelty_flag(
    episodes: DataFrame, data: Location, matcher: TemplateMatcher | None
) -> DataFrame:
    """Flag episodes with a novel log line. Skips deduplication, which cannot affect the flag."""
    lines = get_non_blank_lines(read_table(episodes.sparkSession, data, "log_lines"))
    return flag_novel_episodes(episodes, match_lines(lines, matcher).filter("is_novel"))


def log_matrix(
    spark: SparkSession, data: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build, split and materialize the matrix for ``log_matrix_job`` without writing it."""
    lines = clean_logs(read_table(spark, data, "log_lines"), keep_repeats=True)
    matched_lines = match_lines(lines, load_optional_matcher(spark, data))
    return stratified_split(compute_log_features(matched_lines, "ingest_seq"), settings)


def _write_matrix_and_report(
    matrix: DataFrame, feature_columns: Sequence[str], folder: str, **report_fields
) -> DataFrame:
    """Write a materialized matrix and its ``report.json``; return it in the written column order."""
    spark = matrix.sparkSession
    check_feature_leakage(feature_columns)
    report, *_ = run_concurrently(
        spark,
        lambda: report_split(matrix),
        lambda: write_matrices(matrix, feature_columns, folder),
        lambda: write_table(
            matrix.select(*METADATA_COLUMNS, *feature_columns),
            f"{folder}/matrix.parquet",
        ),
        lambda: write_csv(compute_class_balance(matrix), f"{folder}/label_balance"),
    )
    shape = [sum(report["rows"].values()), len(feature_columns)]
    log.info("Wrote a matrix of %d episodes by %d features to %s.", *shape, folder)
    files.write_json(
        spark, f"{folder}/report.json", {"shape": shape, **report, **report_fields}
    )
    return matrix.select(*METADATA_COLUMNS, *feature_columns)


def feature_matrix_job(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write ``feature_matrix``: 35 features per episode from raw metrics and logs, split 80/20."""
    feature_dfs = _materialize_all(
        _build_episode_features(spark, data, load_optional_matcher(spark, data))
    )
    matrix = stratified_split(join_features(*feature_dfs), settings)
    folder = f"{resolve_output_folder(spark, out_dir, 'matrix')}/feature_matrix"
    report_fields = {
        "repeated_rows": _report_duplicates_by_table(*feature_dfs),
        "test_episodes_learned_from": _count_leaked_episodes(matrix, data),
    }
    return _write_matrix_and_report(matrix, FEATURES, folder, **report_fields)


def log_matrix_job(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and verify ``log_matrix``: 7 features per episode from raw logs, duplicates included."""
    folder = f"{resolve_output_folder(spark, out_dir, 'log-matrix')}/log_matrix"
    matrix = log_matrix(spark, data, settings)
    summary = summarize_features(matrix.filter(col("split") == "train"), LOG_FEATURES)
    statistics = [
        row.asDict() for row in summary.orderBy("feature_no").take(len(LOG_FEATURES))
    ]
    log.info("Train features: %s", statistics)
    output_df = _write_matrix_and_report(
        matrix, LOG_FEATURES, folder, train_features=statistics
    )
    verify_matrices(spark, LOG_FEATURES, folder)
    return output_df


def retrain_and_rebuild_job(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain the templates on the matrix's train split, then rebuild the matrix.

    Only the novelty flag depends on templates, so the episodes are split first and both steps
    use the same split. Overwrites ``template_model`` and ``feature_matrix``.
    """
    folder = resolve_output_folder(spark, out_dir, "retrain")
    feature_dfs = _materialize_all(_build_episode_features(spark, data, matcher=None))
    matrix = stratified_split(join_features(*feature_dfs), settings)
    matcher = TemplateMatcher(
        *train_and_publish_model(spark, data, matrix, folder, settings)
    )
    rebuilt_matrix = materialize(_with_novelty_flag(matrix, data, matcher))
    return _write_matrix_and_report(
        rebuilt_matrix,
        FEATURES,
        f"{folder}/feature_matrix",
        repeated_rows=_report_duplicates_by_table(*feature_dfs),
    )


def raw_log_workflow_job(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest landed log files and write ``workflow_matrix``, including error and warning counts.

    The templates are the digit-masked messages of the train episodes.
    """
    folder = resolve_output_folder(spark, out_dir, "log-workflow")
    records, quarantine = load_logs(spark, data, folder)
    lines = records.withColumns(
        {
            "severity": severity(col("log_level")),
            "exception_code": exception_code(col("exception_type")),
        }
    )
    episodes = stratified_split(
        compute_log_features(match_lines(lines, None), "line_seq"), settings
    )
    novel_episodes = find_episodes_with_unseen_signatures(
        lines.filter(col("log_message") != ""), episodes
    )
    return _write_matrix_and_report(
        materialize(flag_novel_episodes(episodes, novel_episodes)),
        WORKFLOW_FEATURES,
        f"{folder}/workflow_matrix",
        corrupt_records=quarantine.count(),
    )


def split_class_balance(
    spark: SparkSession, data: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total and novel episodes per label in the train and test splits."""
    split_df = compute_matrix_split(spark, data, settings)
    episodes = _with_novelty_flag(split_df, data, load_optional_matcher(spark, data))
    return compute_class_balance(episodes).select(
        "failure_mode",
        "episodes",
        "novel_episodes",
        "train_episodes",
        "test_episodes",
        "novel_train",
        "novel_test",
        "in_both_splits",
    )


def split_leakage_audit(
    spark: SparkSession, data: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the matrix's test episodes that ``template_training_job`` would train on.

    That job splits all episodes with logs, while the matrix splits only those that also have
    metrics, so the splits can differ. If they do, ``retrain_and_rebuild_job`` produces a novelty
    flag without leakage.
    """
    return compute_split_leakage(
        compute_matrix_split(spark, data, settings),
        episode_split(spark, data, settings),
    )


def feature_summary_stats(spark: SparkSession, data: Location) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each of the 35 features."""
    feature_dfs = _build_episode_features(
        spark, data, load_optional_matcher(spark, data)
    )
    return summarize_features(materialize(join_features(*feature_dfs)), FEATURES)


def cycle_feature_backfill(spark: SparkSession, data: Location) -> DataFrame:
    """Backfill the stream's cycle vectors from historical data in one batch, e.g. for training."""
    return stored_cycle_vectors(
        read_table(spark, data, "metric_samples"),
        read_table(spark, data, "log_lines"),
        load_optional_matcher(spark, data),
    )
