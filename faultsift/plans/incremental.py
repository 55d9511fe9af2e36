"""Incremental table update jobs. Each can be interrupted and rerun on the same output directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    percentile_approx,
    zeroifnull,
)

from faultsift.functions.text import fill_missing_text, or_null
from faultsift.operators.columns import union_by_name
from faultsift.operators.dedupe import keep_first_unseen
from faultsift.operators.metric_features import (
    FEATURE_SOURCES,
    METRIC_FEATURES,
    compute_episode_moments,
    merge_moments,
    with_features_from_moments,
)
from faultsift.operators.metrics import (
    STEP_KEY,
    clean_metrics,
    deduplicate_and_filter_steps,
    select_typed_samples,
)
from faultsift.schemas import (
    DOUBLE,
    LOG_COLUMNS,
    METRIC_COLUMNS,
    SPAN_COLUMNS,
    TABLE_SCHEMAS,
    TEXT,
    schema_of,
)
from faultsift.session import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    create_local_dataframe,
)
from faultsift.sources import landing
from faultsift.sources.archive import LabelArchive
from faultsift.sources.arrivals import (
    FILE_VERSION_SCHEMA,
    PendingFiles,
    with_occurrence,
)
from faultsift.sources.batch_table import BatchTable
from faultsift.sources.tables import Location, read_landed_lines, read_table

__all__ = ["metrics_merge_landed", "metric_features_upsert", "append_by_mode_job"]

# Maps each archived dataset to its source table and fixed column list.
ARCHIVES = {
    "metrics": ("metric_samples", METRIC_COLUMNS),
    "logs": ("log_lines", LOG_COLUMNS),
    "spans": ("trace_spans", SPAN_COLUMNS),
}

_FEATURE_ROW_COLUMNS = ("episode_id", "failure_mode", "step_count", *METRIC_FEATURES)


def metrics_merge_landed(
    spark: SparkSession, data: Location, out_dir: str | None = None
) -> DataFrame:
    """Insert new steps from landed metric files into the ``clean_metrics`` table.

    The table is initialized from the cleaned stored samples and is append-only. Rejected lines
    are written to ``quarantine``. Returns a per-episode summary of the merged table.
    """
    folder = resolve_output_folder(spark, out_dir, "merge")
    initial_df = clean_metrics(read_table(spark, data, "metric_samples")).select(
        *METRIC_COLUMNS, lit(False).alias("landed")
    )
    table = BatchTable(spark, f"{folder}/clean_metrics", initial_df.schema)
    quarantine = BatchTable(spark, f"{folder}/quarantine", landing.QUARANTINE_SCHEMA)
    parsed = landing.parse_metrics(read_landed_lines(spark, data))

    def merge_new_steps() -> None:
        if not table.batch_count():
            table.commit(0, initial_df)
        steps = deduplicate_and_filter_steps(
            landing.accepted(parsed), "line_seq"
        ).withColumn("landed", lit(True))
        table.append(
            keep_first_unseen(materialize(steps), table.read(), STEP_KEY, "line_seq")
        )

    def quarantine_rejected_lines() -> None:
        # Match on digest and occurrence: line_seq shifts when a file that sorts earlier arrives.
        rejected, existing = (
            with_occurrence(lines, ["feed", "file_name", "line"], "line_seq")
            for lines in (materialize(landing.rejected(parsed)), quarantine.read())
        )
        quarantine.append(rejected.join(existing, ["digest", "occurrence"], "anti"))

    run_concurrently(spark, merge_new_steps, quarantine_rejected_lines)
    return (
        table.read()
        .groupBy("episode_id")
        .agg(
            count_if(~col("landed")).alias("stored_rows"),
            count_if("landed").alias("inserted_rows"),
            F.max("elapsed_s").alias("last_elapsed_s"),
            avg("cpu_utilization").alias("cpu_mean"),
        )
    )


def select_keyed_samples(raw_df: DataFrame) -> DataFrame:
    """Select the typed feature source columns, dropping samples with an incomplete step key."""
    return select_typed_samples(raw_df, FEATURE_SOURCES).dropna(subset=STEP_KEY)


class MetricFeatureTable:
    """Per-episode metric features, updated incrementally from batches of raw samples.

    ``seen_steps`` tracks the key of every processed step, labelled or not. ``episode_features``
    stores each episode's features with its moments, so a batch never rereads earlier measures.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        empty_df = create_local_dataframe(spark, [], TABLE_SCHEMAS["metric_samples"])
        schema_df = with_features_from_moments(
            compute_episode_moments(select_typed_samples(empty_df))
        )
        step_key_schema = schema_of(episode_id=TEXT, elapsed_s=DOUBLE)
        self._seen = BatchTable(spark, f"{folder}/seen_steps", step_key_schema)
        self._episodes = BatchTable(
            spark, f"{folder}/episode_features", schema_df.schema, ["episode_id"]
        )

    def apply(self, raw_df: DataFrame) -> None:
        """Upsert the episodes that have previously unseen steps in ``raw_df``.

        The episode table commits last. Until then, the batch's entries in ``seen_steps`` are
        ignored, and a retry overwrites them.
        """
        batch_id = self._episodes.batch_count()
        new_steps = materialize(self.unseen(raw_df))
        if new_steps.isEmpty():
            return
        self._seen.stage(batch_id, new_steps)
        updates = compute_episode_moments(
            new_steps.filter(col("failure_mode").isNotNull())
        )
        existing = self._episodes.lookup(updates)
        self._episodes.commit(
            batch_id, with_features_from_moments(merge_moments(updates, existing))
        )

    def unseen(self, raw_df: DataFrame) -> DataFrame:
        """Return the first typed record of each step in ``raw_df`` not in a committed batch."""
        seen_keys = self._seen.read(before=self._episodes.batch_count())
        return keep_first_unseen(
            select_keyed_samples(raw_df), seen_keys, STEP_KEY, "ingest_seq"
        )

    def read(self) -> DataFrame:
        """Return the current label, ``step_count`` and features of every episode."""
        return self._episodes.read().select(*_FEATURE_ROW_COLUMNS)

    def extended(self, episodes: DataFrame, new_steps: DataFrame) -> DataFrame:
        """Preview ``read`` for ``episodes`` with ``new_steps`` applied, plus ``added_steps``."""
        updates = compute_episode_moments(
            new_steps.filter(col("failure_mode").isNotNull())
        )
        updates = updates.join(episodes, "episode_id", "semi")
        existing = self._episodes.lookup(episodes)
        return with_features_from_moments(merge_moments(updates, existing)).select(
            *_FEATURE_ROW_COLUMNS, "added_steps"
        )


def metric_features_upsert(
    spark: SparkSession, data: Location, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert metric features from new and changed files in evenly sized batches.

    ``applied_files`` is only an optimization to avoid rereading files. Rows are deduplicated by
    step key, so a resumed run skips the batches that it has already applied.
    """
    folder = resolve_output_folder(spark, out_dir, "upsert")
    table = MetricFeatureTable(spark, folder)
    applied_files = BatchTable(spark, f"{folder}/applied_files", FILE_VERSION_SCHEMA)
    if pending_files := PendingFiles(
        spark, data, "metric_samples", applied_files.read()
    ):
        pending_df = pending_files.rows()
        ingest_seq = col("ingest_seq")
        percentiles = [(index + 1) / batches for index in range(batches)]
        (upper_bounds,) = pending_df.agg(
            percentile_approx(ingest_seq, percentiles, 100)
        ).first()
        for upper_bound in (upper_bounds or [])[:-1]:
            table.apply(pending_df.filter(ingest_seq <= upper_bound))
            pending_df = pending_df.filter(ingest_seq > upper_bound)
        table.apply(pending_df)
        applied_files.commit(applied_files.batch_count(), pending_files.files)
    return table.read()


def append_by_mode_job(
    spark: SparkSession, data: Location, out_dir: str | None = None
) -> DataFrame:
    """Archive raw metrics, logs and spans as CSV, appending by label, and count the stored rows.

    An interrupted run resumes with the missing labels. After a completed run, the next one
    starts from scratch.
    """
    folder = resolve_output_folder(spark, out_dir, "archive")
    archives = {
        name: LabelArchive(spark, f"{folder}/{name}", columns)
        for name, (_, columns) in ARCHIVES.items()
    }
    run_concurrently(
        spark,
        *(
            partial(archives[name].fill, read_table(spark, data, table))
            for name, (table, _) in ARCHIVES.items()
        ),
    )
    for archive in archives.values():
        archive.finish()
    return union_by_name(
        _count_by_label(name, archives[name].read()) for name in archives
    )


def _count_by_label(dataset: str, df: DataFrame) -> DataFrame:
    episode_sizes = df.groupBy(
        fill_missing_text("failure_mode").alias("failure_mode"),
        or_null("episode_id").alias("episode_id"),
    ).count()
    agg_exprs = (
        zeroifnull(F.sum("count")).alias("row_count"),
        count_distinct("episode_id").alias("episodes"),
    )
    per_label = episode_sizes.groupBy("failure_mode").agg(
        lit(False).alias("is_total"), *agg_exprs
    )
    total = episode_sizes.agg(
        lit("").alias("failure_mode"), lit(True).alias("is_total"), *agg_exprs
    )
    return per_label.union(total).select(lit(dataset).alias("dataset"), "*")
