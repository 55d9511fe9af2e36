"""Streaming ingestion of landed files."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from faultsift.operators.columns import union_by_name
from faultsift.schemas import LANDED_LINE_SCHEMA, LONG, TEXT, schema_of
from faultsift.session import cached, run_concurrently, create_local_dataframe
from faultsift.sources import landing
from faultsift.sources.tables import (
    Location,
    with_arrival_sequence,
    stream_landed_lines,
)
from faultsift.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

__all__ = ["stream_landing_files"]

POLL_INTERVAL_S = 10

# CSV fields are loaded as strings without validating their values; downstream jobs clean them.
_PARSERS = {
    **{feed: partial(landing.parse_csv, feed=feed) for feed in landing.CSV_FEEDS},
    "traces": landing.parse_traces,
}

_FILE_KEY = ["feed", "file_name"]
_FILE_AUDIT_SCHEMA = schema_of(
    feed=TEXT,
    file_name=TEXT,
    line_count=LONG,
    loaded_lines=LONG,
    skipped_lines=LONG,
    corrupt_lines=LONG,
)


def stream_landing_files(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Route landed records to a table per feed and corrupt lines to ``quarantine``.

    Returns per-file audit counts covering every input line. Loaded and corrupt counts are
    computed from the committed output.
    """
    job = StreamJob(spark, "landed", out_dir, trigger, POLL_INTERVAL_S)
    stream = stream_landed_lines(spark, data, trigger.files_per_batch)
    empty_df = create_local_dataframe(spark, [], LANDED_LINE_SCHEMA)
    tables = {
        feed: job.table(feed, _select_valid_records(_PARSERS[feed](empty_df)).schema)
        for feed in _PARSERS
    }
    quarantine = job.table("quarantine", landing.QUARANTINE_SCHEMA)
    audit_table = job.table("receipts", _FILE_AUDIT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            lines = stack.enter_context(
                cached(with_arrival_sequence(batch_df, batch_id, "line_seq"))
            )
            parsed = {
                feed: stack.enter_context(cached(parse(lines)))
                for feed, parse in _PARSERS.items()
            }
            commits = (
                partial(
                    tables[feed].commit, batch_id, _select_valid_records(parsed[feed])
                )
                for feed in tables
            )
            run_concurrently(lines.sparkSession, *commits)
            rejected_dfs = [
                *map(landing.rejected, parsed.values()),
                landing.reject_unknown_feeds(lines),
            ]
            quarantine.commit(batch_id, union_by_name(rejected_dfs))
            count_dfs = [
                _with_unit_count(lines, "line_count"),
                _with_unit_count(lines.filter(landing.is_skipped()), "skipped_lines"),
                _with_unit_count(quarantine.changes(batch_id), "corrupt_lines"),
                *(
                    _with_unit_count(table.changes(batch_id), "loaded_lines")
                    for table in tables.values()
                ),
            ]
            audit_table.commit(batch_id, _sum_counts_by_file(union_by_name(count_dfs)))

    job.run(stream, process_batch)
    return _sum_counts_by_file(audit_table.read())


def _select_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull()).drop("line", "reason")


def _with_unit_count(df: DataFrame, count_column: str) -> DataFrame:
    return df.select(*_FILE_KEY, lit(1).alias(count_column))


def _sum_counts_by_file(counts_df: DataFrame) -> DataFrame:
    count_columns = _FILE_AUDIT_SCHEMA.fieldNames()[len(_FILE_KEY) :]
    return counts_df.groupBy(*_FILE_KEY).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )
