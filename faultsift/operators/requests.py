"""Latency histograms, quantiles and late-arrival detection for completed HTTP requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from faultsift.functions.histograms import REQUEST_HISTOGRAM
from faultsift.functions.text import period_start
from faultsift.operators.ordered import BLOCK, with_preceding_max, with_running_sums
from faultsift.session import materialize

SERIES_KEY = ("method", "route", "code")
SCRAPE_INTERVAL_S = 4
SCRAPE_ROUTE = "/metrics"


def observations(requests: DataFrame) -> DataFrame:
    """Fill in missing routes from the request path and filter out metrics scrapes."""
    route = coalesce(nullif("route", lit("")), "path")
    return requests.withColumn("route", route).filter(col("route") != SCRAPE_ROUTE)


def build_window_histograms(requests: DataFrame) -> DataFrame:
    """Aggregate histogram totals per series and scrape interval, omitting empty intervals."""
    window_start = period_start("ts", SCRAPE_INTERVAL_S).alias("window_start")
    totals = REQUEST_HISTOGRAM.observe("duration_ms")
    return observations(requests).groupBy(window_start, *SERIES_KEY).agg(*totals)


def with_bucket_array(histograms: DataFrame) -> DataFrame:
    """Convert histogram totals to ``request_count``, ``duration_sum_s`` and ``bucket_counts``."""
    return histograms.withColumns(
        {
            "request_count": col("observations"),
            "duration_sum_s": REQUEST_HISTOGRAM.sum_s(),
            "bucket_counts": array(*REQUEST_HISTOGRAM.buckets),
        }
    ).drop(*REQUEST_HISTOGRAM.totals)


def build_cumulative_histograms(requests: DataFrame) -> DataFrame:
    """Build the cumulative histogram of each series at every scrape with new requests.

    Running sums are partitioned by series and day, so a window partition has at most 21,600 rows
    regardless of traffic.
    """
    window_end = timestamp_seconds(unix_seconds("window_start") + SCRAPE_INTERVAL_S)
    deltas = build_window_histograms(requests).select(
        *SERIES_KEY,
        window_end.alias("scrape_time"),
        col("observations").alias("new_requests"),
        period_start("window_start", 86_400).alias(BLOCK),
        *REQUEST_HISTOGRAM.totals,
    )
    totals = {name: col(name) for name in REQUEST_HISTOGRAM.totals}
    return with_bucket_array(
        with_running_sums(materialize(deltas), SERIES_KEY, ["scrape_time"], totals)
    )


def compute_endpoint_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per method and route from a fixed-size histogram."""
    histograms = (
        observations(requests)
        .groupBy("method", "route")
        .agg(
            *REQUEST_HISTOGRAM.observe("duration_ms"),
            count_if(col("code") >= 500).alias("server_errors"),
            (F.min("duration_ms") / 1000).alias("least_s"),
            (F.max("duration_ms") / 1000).alias("greatest_s"),
        )
    )
    bounds = col("least_s"), col("greatest_s")
    return histograms.select(
        "method",
        "route",
        col("observations").alias("request_count"),
        "server_errors",
        *(
            REQUEST_HISTOGRAM.quantile(percentile, *bounds).alias(f"p{percentile}_s")
            for percentile in (50, 95, 99)
        ),
    )


def find_late_requests(
    requests: DataFrame, max_lateness_s: int = SCRAPE_INTERVAL_S
) -> DataFrame:
    """Return requests more than ``max_lateness_s`` behind the latest event time seen so far."""
    arrivals = with_preceding_max(
        requests.select("ingest_seq", "ts"), "ingest_seq", "ts", "newest_ts"
    )
    lateness_s = (unix_micros("newest_ts") - unix_micros("ts")) / 1_000_000
    return arrivals.withColumn("late_s", lateness_s).filter(
        col("late_s") > max_lateness_s
    )
