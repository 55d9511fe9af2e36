"""Incremental refresh of the episode matrix as metric and log files land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from faultsift.operators.columns import union_by_name
from faultsift.operators.dedupe import keep_first, keep_first_unseen
from faultsift.operators.log_features import (
    merge_log_aggregates,
    build_log_aggregates,
    with_severity_ratio,
)
from faultsift.operators.logs import (
    deduplicate_logs,
    fill_missing_log_values,
    normalize_logs,
)
from faultsift.operators.matrix import FEATURES
from faultsift.operators.metrics import STEP_KEY
from faultsift.plans.incremental import MetricFeatureTable, select_keyed_samples
from faultsift.schemas import BINARY, LOG_COLUMNS, schema_of
from faultsift.session import cached, run_concurrently
from faultsift.sources import landing
from faultsift.sources.arrivals import digest
from faultsift.sources.tables import (
    Location,
    with_arrival_sequence,
    read_table,
    stream_landed_lines,
)
from faultsift.streaming.landing import POLL_INTERVAL_S
from faultsift.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob
from faultsift.templates.matching import TemplateMatcher, match_lines
from faultsift.templates.store import load_optional_matcher

__all__ = ["stream_matrix_refresh_job"]

_EPISODE_KEY = ["episode_id"]
_LINE_KEY_SCHEMA = schema_of(digest=BINARY)


class _LogAggregateTable:
    """Per-episode log aggregates, with lines deduplicated within and across batches."""

    def __init__(
        self, job: StreamJob, stored_lines: DataFrame, matcher: TemplateMatcher | None
    ) -> None:
        self._matcher = matcher
        self._seen = job.table("seen_lines", _LINE_KEY_SCHEMA)
        schema = self._tally(fill_missing_log_values(stored_lines), None).schema
        self.table = job.table("log_tallies", schema, _EPISODE_KEY)

    def apply(self, raw_lines: DataFrame, batch_id: int) -> None:
        lines = deduplicate_logs(fill_missing_log_values(raw_lines)).withColumn(
            "digest", digest(LOG_COLUMNS)
        )
        if batch_id:
            lines = keep_first_unseen(
                lines, self._seen.read(before=batch_id), ["digest"], "ingest_seq"
            )
        with cached(lines):
            self._seen.commit(batch_id, lines)
            self.table.fold(
                batch_id, self._tally(lines, self._matcher), merge_log_aggregates()
            )

    @staticmethod
    def _tally(lines: DataFrame, matcher: TemplateMatcher | None) -> DataFrame:
        return (
            match_lines(normalize_logs(lines), matcher)
            .groupBy(*_EPISODE_KEY)
            .agg(*build_log_aggregates())
        )


def stream_matrix_refresh_job(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally refresh the labelled 35-feature ``matrix`` as CSV metric and log files land.

    The stored tables are aggregated once, as batch 0. Landed records are then treated as
    additional raw rows, and corrupt lines go to ``quarantine``. Each batch recomputes only the
    affected episodes, from their stored moments and landed steps. Those steps are retained because
    duplicates can arrive out of order: one that landed earlier may be delivered later.
    """
    job = StreamJob(spark, "episode_matrix", out_dir, pace, POLL_INTERVAL_S)
    samples, lines = (
        read_table(spark, data, name) for name in ("metric_samples", "log_lines")
    )
    metrics_table = MetricFeatureTable(spark, job.folder)
    log_aggregates = _LogAggregateTable(job, lines, load_optional_matcher(spark, data))
    steps_table = job.table(
        "landed_steps", select_keyed_samples(samples).schema, STEP_KEY
    )
    quarantine_table = job.table("quarantine", landing.QUARANTINE_SCHEMA)

    def build_matrix_rows(
        metrics_df: DataFrame, log_aggregates_df: DataFrame
    ) -> DataFrame:
        joined = metrics_df.join(with_severity_ratio(log_aggregates_df), _EPISODE_KEY)
        landed_steps = col("added_steps").alias("landed_steps")
        return joined.select(
            *_EPISODE_KEY, "failure_mode", "step_count", landed_steps, *FEATURES
        )

    def build_initial_rows() -> DataFrame:
        return build_matrix_rows(
            metrics_table.read().withColumn("added_steps", expr("0L")),
            log_aggregates.table.read(),
        )

    matrix_table = job.table(
        "matrix",
        build_initial_rows().schema,
        _EPISODE_KEY,
        None,
        "step_count IS NOT NULL",
    )
    if not matrix_table.batch_count():
        run_concurrently(
            spark,
            lambda: metrics_table.apply(samples),
            lambda: log_aggregates.apply(lines, 0),
        )
        matrix_table.commit(0, build_initial_rows())

    def upsert_steps(raw_samples: DataFrame, batch_id: int) -> None:
        with cached(metrics_table.unseen(raw_samples)) as new_steps:
            candidates = new_steps.unionByName(
                steps_table.lookup(new_steps, before=batch_id)
            )
            steps_table.commit(batch_id, keep_first(candidates, STEP_KEY, "ingest_seq"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            with_arrival_sequence(batch_df, batch_id, "line_seq")
        ) as landed_lines:
            parsed_feeds = [
                landing.parse_csv(landed_lines, feed) for feed in ("metrics", "logs")
            ]
            new_samples, new_lines = (
                landing.accepted(df).withColumnRenamed("line_seq", "ingest_seq")
                for df in parsed_feeds
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: upsert_steps(new_samples, batch_id),
                lambda: log_aggregates.apply(new_lines, batch_id + 1),
                lambda: quarantine_table.commit(
                    batch_id, union_by_name(map(landing.rejected, parsed_feeds))
                ),
            )
        changes = (
            steps_table.changes(batch_id),
            log_aggregates.table.changes(batch_id + 1),
        )
        affected_episodes = union_by_name(
            df.select(*_EPISODE_KEY) for df in changes
        ).distinct()
        metrics_df = metrics_table.extended(
            affected_episodes, steps_table.groups(affected_episodes)
        )
        updated_rows = build_matrix_rows(
            metrics_df, log_aggregates.table.lookup(affected_episodes)
        )
        matrix_table.commit(
            batch_id + 1, affected_episodes.join(updated_rows, _EPISODE_KEY, "left")
        )

    job.run(stream_landed_lines(spark, data, pace.files_per_batch), process_batch)
    return matrix_table.read()
