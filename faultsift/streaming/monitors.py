"""Streaming latency histograms for requests and background tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faultsift.functions.histograms import REQUEST_HISTOGRAM, TASK_HISTOGRAM, Histogram
from faultsift.operators.requests import (
    SCRAPE_INTERVAL_S,
    SERIES_KEY,
    observations,
    build_window_histograms,
    with_bucket_array,
)
from faultsift.sources.tables import Location
from faultsift.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

__all__ = [
    "stream_request_histogram_job",
    "stream_task_metrics_job",
    "stream_request_windows",
]


def _upsert_histogram(
    job: StreamJob,
    df: DataFrame,
    series_keys: Sequence[str],
    histogram: Histogram,
    count_column: str,
) -> DataFrame:
    totals = df.groupBy(*series_keys).agg(*histogram.observe("duration_ms"))
    buckets = totals.select(
        *series_keys,
        histogram.bucket_rows(),
        col("observations").alias(count_column),
        histogram.sum_s().alias("duration_sum_s"),
    )
    return job.upsert(buckets, [*series_keys, "le"])


def stream_request_histogram_job(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running latency histogram per method, route and status code."""
    job = StreamJob(spark, "request_histogram", out_dir, pace, SCRAPE_INTERVAL_S)
    requests = observations(job.read(data, "http_requests"))
    return _upsert_histogram(
        job, requests, SERIES_KEY, REQUEST_HISTOGRAM, "request_count"
    )


def stream_task_metrics_job(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running count and duration histogram of background tasks per status."""
    job = StreamJob(spark, "task_metrics", out_dir, pace, SCRAPE_INTERVAL_S)
    task_runs = job.read(data, "task_runs")
    return _upsert_histogram(job, task_runs, ["status"], TASK_HISTOGRAM, "task_total")


def stream_request_windows(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a latency histogram per series and 4-second window, including late requests."""
    job = StreamJob(spark, "request_windows", out_dir, pace, SCRAPE_INTERVAL_S)
    requests = job.read(data, "http_requests")
    schema = build_window_histograms(requests).schema
    windows_table = job.table(
        "windows", schema, ["window_start", *SERIES_KEY], "window_start"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows_table.fold(
            batch_id, build_window_histograms(batch_df), REQUEST_HISTOGRAM.merge()
        )

    job.run(requests, process_batch)
    return with_bucket_array(windows_table.read())
