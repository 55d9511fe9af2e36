"""Streaming jobs that compute features, alerts and activity counts from logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
)

from faultsift.functions.text import (
    event_time,
    fill_missing_text,
    or_null,
    period_start,
)
from faultsift.operators import cycles
from faultsift.operators.cycles import CYCLE_KEY, CYCLE_S
from faultsift.operators.log_features import merge_log_aggregates
from faultsift.operators.logs import get_non_blank_lines
from faultsift.schemas import INT, LONG, TEXT, schema_of
from faultsift.sources.tables import Location, with_arrival_sequence
from faultsift.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob
from faultsift.templates.store import load_optional_matcher, load_matcher

__all__ = [
    "stream_cycle_log_job",
    "stream_novel_alerts",
    "stream_active_episodes_approx",
]

ALERT_INTERVAL_S = 4

# An HLL sketch with 2^14 registers counts distinct episodes with a standard error below 1%.
_SKETCH_BITS = 14

_ALERT_SCHEMA = schema_of(
    episode_id=TEXT,
    novel_lines=LONG,
    first_ingest_seq=LONG,
    first_message=TEXT,
    first_template_id=LONG,
    max_severity=INT,
)


def stream_cycle_log_job(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Compute features and ordered evidence per episode and inference cycle from the log stream.

    ``cycles`` stores the aggregates used to derive the features. ``evidence`` stores one row per
    line, so the stream never has to collect or rewrite a cycle's lines, however many there are.
    """
    job = StreamJob(spark, "cycle_logs", out_dir, pace, CYCLE_S)
    log_stream = job.read(data, "log_lines")
    matcher = load_optional_matcher(spark, data)
    lines = cycles.cycle_lines(log_stream, None)
    evidence_table = job.table("evidence", lines.schema)
    cycles_table = job.table(
        "cycles", cycles.cycle_tallies(lines).schema, CYCLE_KEY, "cycle_start"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        evidence_table.commit(
            batch_id,
            cycles.cycle_lines(with_arrival_sequence(batch_df, batch_id), matcher),
        )
        cycles_table.fold(
            batch_id,
            cycles.cycle_tallies(evidence_table.changes(batch_id)),
            merge_log_aggregates(),
        )

    job.run(log_stream, process_batch)
    return cycles.features_and_evidence(cycles_table.read(), evidence_table.read())


def stream_novel_alerts(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one alert per episode that logs a message unknown to the frozen template model."""
    job = StreamJob(spark, "novel_alerts", out_dir, pace, ALERT_INTERVAL_S)
    matcher = load_matcher(spark, data)
    alerts_table = job.table("alerts", _ALERT_SCHEMA, ["episode_id"])
    merge_exprs = [
        F.sum("novel_lines").alias("novel_lines"),
        F.min("first_ingest_seq").alias("first_ingest_seq"),
        min_by("first_message", "first_ingest_seq").alias("first_message"),
        min_by("first_template_id", "first_ingest_seq").alias("first_template_id"),
        F.max("max_severity").alias("max_severity"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = get_non_blank_lines(with_arrival_sequence(batch_df, batch_id)).filter(
            "episode_id != ''"
        )
        novel_lines = matcher.match(lines).filter("is_novel")
        line_alerts = novel_lines.selectExpr(
            "episode_id", "1L", "ingest_seq", "log_message", "template_id", "severity"
        ).toDF(*_ALERT_SCHEMA.fieldNames())
        alerts_table.fold(
            batch_id, line_alerts.groupBy("episode_id").agg(*merge_exprs), merge_exprs
        )

    job.run(job.read(data, "log_lines"), process_batch)
    return alerts_table.read()


def stream_active_episodes_approx(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Estimate the distinct episodes logging per service and hour with fixed-size HLL sketches."""
    job = StreamJob(spark, "active_episodes", out_dir, pace, CYCLE_S)
    lines = job.read(data, "log_lines").select(
        fill_missing_text("service").alias("service"),
        period_start(event_time("timestamp"), 3600).alias("hour_start"),
        or_null("episode_id").alias("episode_id"),
    )
    keys = ["service", "hour_start"]

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys, "episode_id")
            .count()
            .groupBy(*keys)
            .agg(
                F.sum("count").alias("line_count"),
                hll_sketch_agg("episode_id", _SKETCH_BITS).alias("sketch"),
            )
        )

    merge_exprs = [
        F.sum("line_count").alias("line_count"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    hourly_table = job.table(
        "hours", aggregate_hourly(lines).schema, keys, "hour_start"
    )
    job.run(
        lines.dropna(),
        lambda df, batch_id: hourly_table.fold(
            batch_id, aggregate_hourly(df), merge_exprs
        ),
    )
    return (
        hourly_table.read()
        .withColumn("episodes", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )
