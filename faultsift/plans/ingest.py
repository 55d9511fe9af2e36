"""Ingestion jobs for landed files. Each writes its feed's table and ``<feed>_quarantine``."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    count,
    greatest,
    lit,
    size,
)

from faultsift.functions.text import event_time, number
from faultsift.operators.columns import union_by_name
from faultsift.operators.dedupe import keep_first
from faultsift.operators.logs import deduplicate_logs, normalize_logs
from faultsift.operators.spans import SPAN_KEY
from faultsift.schemas import LOG_COLUMNS, SPAN_COLUMNS
from faultsift.session import resolve_output_folder, run_concurrently
from faultsift.sources import landing
from faultsift.sources.exports import write_table
from faultsift.sources.tables import Location, read_landed_lines

__all__ = [
    "ingest_metrics_csv",
    "ingest_logs_csv",
    "ingest_spans_csv",
    "ingest_traces_jsonl",
    "landing_reject_reasons",
]

log = logging.getLogger(__name__)


def _load_feed(
    spark: SparkSession,
    data: Location,
    out_dir: str | None,
    feed: str,
    transform: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> tuple[DataFrame, DataFrame]:
    """Write a feed's transformed records and its rejected lines, and return both.

    The quarantine write rescans the input. It needs only each line's validation result, which is
    cheaper than caching the whole parsed feed.
    """
    folder = resolve_output_folder(spark, out_dir, f"ingest-{feed}")
    parsed = landing.PARSERS[feed](read_landed_lines(spark, data))
    records, quarantine = run_concurrently(
        spark,
        lambda: write_table(transform(landing.accepted(parsed)), f"{folder}/{feed}"),
        lambda: write_table(landing.rejected(parsed), f"{folder}/{feed}_quarantine"),
    )
    log.info("Quarantined %d corrupt %s lines.", quarantine.count(), feed)
    return records, quarantine


def _with_event_time(columns: tuple[str, ...]) -> list[str]:
    return ["event_time" if name == "timestamp" else name for name in columns]


def ingest_metrics_csv(
    spark: SparkSession, data: Location, out_dir: str | None = None
) -> DataFrame:
    """Load landed metric files into a typed table; unparseable values become null."""
    return _load_feed(spark, data, out_dir, "metrics")[0]


def load_logs(
    spark: SparkSession, data: Location, out_dir: str | None
) -> tuple[DataFrame, ...]:
    """Load landed log files and return the stored records and quarantined lines."""

    def transform(records: DataFrame) -> DataFrame:
        typed_cols = {
            "elapsed_s": number("elapsed_s"),
            "event_time": event_time("timestamp"),
        }
        lines = normalize_logs(deduplicate_logs(records, "line_seq")).withColumns(
            typed_cols
        )
        return lines.select("line_seq", *_with_event_time(LOG_COLUMNS))

    return _load_feed(spark, data, out_dir, "logs", transform)


def ingest_logs_csv(
    spark: SparkSession, data: Location, out_dir: str | None = None
) -> DataFrame:
    """Load, deduplicate and normalize landed log records, quarantining corrupt ones."""
    return load_logs(spark, data, out_dir)[0]


def ingest_spans_csv(
    spark: SparkSession, data: Location, out_dir: str | None = None
) -> DataFrame:
    """Load landed span files into a typed table, keeping the first record for each span."""

    def transform(records: DataFrame) -> DataFrame:
        value_cols = [
            name for name in _with_event_time(SPAN_COLUMNS) if name not in SPAN_KEY
        ]
        return keep_first(
            records.select(*SPAN_KEY, "line_seq", *value_cols), SPAN_KEY, "line_seq"
        )

    return _load_feed(spark, data, out_dir, "spans", transform)[0]


def ingest_traces_jsonl(
    spark: SparkSession, data: Location, out_dir: str | None = None
) -> DataFrame:
    """Load landed JSON Lines traces into a nested table and report each line's ingestion status."""
    traces, quarantine = _load_feed(spark, data, out_dir, "traces")
    spans = coalesce("spans", array())
    attribute_count = aggregate(
        spans, lit(0), lambda acc, span: acc + greatest(size(span.attributes), lit(0))
    )
    summaries = traces.select(
        "line_seq",
        lit(True).alias("accepted"),
        "trace_id",
        "timestamp",
        "service",
        "failure_mode",
        "gc_event",
        size(spans).alias("span_count"),
        attribute_count.alias("attribute_count"),
        array_max("spans.duration_ms").alias("longest_span_ms"),
    )
    return union_by_name(
        [summaries, quarantine.select("line_seq", lit(False).alias("accepted"))]
    )


def landing_reject_reasons(spark: SparkSession, data: Location) -> DataFrame:
    """Count the lines the loaders would reject per landed file and reason, without writing."""
    return (
        landing.find_rejected_lines(read_landed_lines(spark, data))
        .groupBy("feed", "file_name", "reason")
        .agg(count("*").alias("line_count"), F.min("line_seq").alias("first_line_seq"))
    )
