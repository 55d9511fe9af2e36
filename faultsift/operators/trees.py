"""Diagnostics over nested traces, computed within each row so that only results are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    map_entries,
    posexplode,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from faultsift.functions.statistics import finite_or_null
from faultsift.operators.columns import with_pushdown_barrier

# Upper bounds on a healthy request's self time and on the duration of any single child span.
HEALTHY_OWN_MS = 20
HEALTHY_CHILD_MS = 35


def _is_root(span: Column) -> Column:
    return span.isNotNull() & (coalesce(span.parent_span_id, lit("")) == "")


def _get_attribute(span: Column, name: str) -> Column:
    return try_element_at(span.attributes, lit(name))


def _finite_values(values: Column) -> Column:
    return F.filter(values, lambda value: finite_or_null(value).isNotNull())


def _array_sum(values: Column, data_type: str) -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def flatten_traces(traces: DataFrame) -> DataFrame:
    """Explode traces into one row per span, with attributes as sorted ``key=value`` strings."""
    exploded_df = traces.dropDuplicates(["trace_id"]).select(
        "trace_id",
        "timestamp",
        "failure_mode",
        posexplode("spans").alias("place", "span"),
    )
    attribute_pairs = transform(
        map_entries("span.attributes"),
        lambda entry: concat(entry.key, lit("="), coalesce(entry.value, lit(""))),
    )
    return exploded_df.select(
        "trace_id",
        (col("place") + 1).alias("span_no"),
        "timestamp",
        "failure_mode",
        "span.span_id",
        "span.parent_span_id",
        "span.operation",
        "span.service",
        "span.start_offset_ms",
        "span.duration_ms",
        "span.status",
        coalesce(sort_array(attribute_pairs), array()).alias("attribute_pairs"),
    )


def compute_unaccounted_time(traces: DataFrame) -> DataFrame:
    """Compute each root span's duration minus the total duration of its direct children.

    Only single-root traces with a finite root duration are included. A request is ``stalled`` if
    the gap exceeds ``HEALTHY_OWN_MS`` although no child was slow, which is typical of a GC pause.
    """
    root = get("roots", 0)
    single_root_df = with_pushdown_barrier(
        traces, "roots", F.filter("spans", _is_root)
    ).filter((size("roots") == 1) & finite_or_null(root.duration_ms).isNotNull())
    children = F.filter(
        "spans", lambda span: ~_is_root(span) & (span.parent_span_id == root.span_id)
    )
    durations_df = single_root_df.withColumn("durations", children.duration_ms)
    durations = _finite_values(col("durations"))
    gap_ms = F.round(root.duration_ms - _array_sum(durations, "double"), 2)
    has_slow_child = exists(durations, lambda duration: duration > HEALTHY_CHILD_MS)
    return durations_df.select(
        "trace_id",
        "failure_mode",
        "gc_event",
        root.duration_ms.alias("root_ms"),
        size("durations").alias("child_count"),
        F.round(_array_sum(durations, "double"), 2).alias("children_ms"),
        gap_ms.alias("gap_ms"),
        ((gap_ms > HEALTHY_OWN_MS) & ~has_slow_child).alias("stalled"),
    ).distinct()


def find_slow_queries_after_cache_miss(traces: DataFrame) -> DataFrame:
    """Find traces in which a slow database query starts after a cache miss."""

    def is_cache_miss(span: Column) -> Column:
        return (span.operation == "cache_lookup") & (
            _get_attribute(span, "cache.result") == "MISS"
        )

    def is_slow_query(span: Column) -> Column:
        return (
            (span.operation == "db_query")
            & (finite_or_null(span.duration_ms) > HEALTHY_CHILD_MS)
            & (finite_or_null(span.start_offset_ms) > col("first_miss_ms"))
        )

    def parse_rows_examined(span: Column) -> Column:
        raw_value = _get_attribute(span, "db.rows_examined")
        return when(raw_value.rlike(r"\A\d{1,12}\z"), raw_value.try_cast("long"))

    first_miss_ms = array_min(
        _finite_values(F.filter("spans", is_cache_miss).start_offset_ms)
    )
    first_miss_df = with_pushdown_barrier(traces, "first_miss_ms", first_miss_ms)
    slow_queries_df = with_pushdown_barrier(
        first_miss_df, "slow", F.filter("spans", is_slow_query)
    )
    row_counts = array_compact(transform("slow", parse_rows_examined))
    return (
        slow_queries_df.filter(size("slow") > 0)
        .select(
            "trace_id",
            "service",
            "failure_mode",
            size("slow").alias("slow_queries"),
            array_max("slow.duration_ms").alias("slowest_ms"),
            when(size(row_counts) > 0, _array_sum(row_counts, "long")).alias(
                "rows_examined"
            ),
        )
        .distinct()
    )
