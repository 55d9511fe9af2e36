"""Queries over the flat spans and the nested traces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, size

from faultsift.operators import spans, trees
from faultsift.session import resolve_output_folder
from faultsift.sources.exports import write_jsonl
from faultsift.sources.tables import Location, read_table

__all__ = [
    "trace_flatten",
    "trace_dead_time",
    "cache_miss_slow_query",
    "span_parent_links",
    "span_depths",
    "trace_shape_counts",
    "status_propagation_violations",
    "span_peer_breakdown",
    "mode_time_breakdown",
    "span_latency_quantiles_approx",
    "traces_export_jsonl",
]


def trace_flatten(spark: SparkSession, data: Location) -> DataFrame:
    """Flatten nested trace documents to one row per span."""
    return trees.flatten_traces(read_table(spark, data, "trace_trees"))


def trace_dead_time(spark: SparkSession, data: Location) -> DataFrame:
    """Compute each request's time not accounted for by child spans, and flag stalled requests."""
    return trees.compute_unaccounted_time(read_table(spark, data, "trace_trees"))


def cache_miss_slow_query(spark: SparkSession, data: Location) -> DataFrame:
    """Find requests in which a slow query follows a cache miss, indicating a cache stampede."""
    return trees.find_slow_queries_after_cache_miss(
        read_table(spark, data, "trace_trees")
    )


def span_parent_links(spark: SparkSession, data: Location) -> DataFrame:
    """Join each child span to its parent, and identify orphaned spans."""
    return spans.join_parent_spans(read_table(spark, data, "trace_spans"))


def span_depths(spark: SparkSession, data: Location) -> DataFrame:
    """Resolve each span's root and depth, and identify broken or cyclic parent chains."""
    return spans.resolve_depths(read_table(spark, data, "trace_spans"))


def trace_shape_counts(spark: SparkSession, data: Location) -> DataFrame:
    """Count traces by their number of spans, roots and orphans, to show fan-out and span loss."""
    return spans.count_trace_shapes(read_table(spark, data, "trace_spans"))


def status_propagation_violations(spark: SparkSession, data: Location) -> DataFrame:
    """List traces violating the rule that a request fails if and only if one of its queries does."""
    return spans.find_status_violations(read_table(spark, data, "trace_spans"))


def span_peer_breakdown(spark: SparkSession, data: Location) -> DataFrame:
    """Aggregate span counts, errors and duration by service, operation and peer service."""
    return spans.compute_peer_breakdown(read_table(spark, data, "trace_spans"))


def mode_time_breakdown(spark: SparkSession, data: Location) -> DataFrame:
    """Show where requests spend their time under each failure mode."""
    return spans.compute_time_breakdown(read_table(spark, data, "trace_spans"))


def span_latency_quantiles_approx(spark: SparkSession, data: Location) -> DataFrame:
    """Estimate span duration quantiles per service, version and operation, to detect regressions."""
    return spans.compute_latency_quantiles(read_table(spark, data, "trace_spans"))


def traces_export_jsonl(
    spark: SparkSession, data: Location, out_dir: str | None = None
) -> DataFrame:
    """Export one JSON document per trace to ``traces.jsonl``, then read back and summarise them."""
    documents = write_jsonl(
        spans.build_trace_documents(read_table(spark, data, "trace_spans")),
        f"{resolve_output_folder(spark, out_dir, 'export')}/traces.jsonl",
    )
    error_statuses = F.filter(
        "spans.span_status", lambda status: status == spans.ERROR_STATUS
    )
    return documents.select(
        "trace_id",
        col("spans.span_id").alias("span_ids"),
        col("spans.span_name").alias("span_names"),
        size("spans").alias("span_count"),
        size(error_statuses).alias("error_spans"),
        array_max("spans.span_duration_ms").alias("longest_span_ms"),
    )
