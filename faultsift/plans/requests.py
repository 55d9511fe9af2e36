"""Queries over the stored HTTP requests."""

from pyspark.sql import DataFrame, SparkSession

from faultsift.operators import requests
from faultsift.sources.tables import Location, read_table

__all__ = ["request_scrape_series", "request_quantiles_approx", "late_request_audit"]


def request_scrape_series(spark: SparkSession, data: Location) -> DataFrame:
    """Reconstruct the cumulative request histograms at a 4-second scrape interval."""
    return requests.build_cumulative_histograms(
        read_table(spark, data, "http_requests")
    )


def request_quantiles_approx(spark: SparkSession, data: Location) -> DataFrame:
    """Estimate median and tail latency per endpoint, limited by histogram bucket resolution."""
    return requests.compute_endpoint_quantiles(read_table(spark, data, "http_requests"))


def late_request_audit(spark: SparkSession, data: Location) -> DataFrame:
    """Find requests that arrived more than one scrape interval late, to tune allowed lateness."""
    return requests.find_late_requests(read_table(spark, data, "http_requests"))
