"""Diagnostics over flat spans. Only the trace export assumes that traces are small."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from faultsift.functions.statistics import SKETCH_ACCURACY, finite_or_null
from faultsift.operators.skew import find_hot_keys, salted_join
from faultsift.schemas import SPAN_COLUMNS
from faultsift.session import materialize

SPAN_KEY = ("trace_id", "span_id")
ERROR_STATUS = "ERROR"

_PARENT_KEY = ("trace_id", "parent_span_id")


def deduplicate_spans(spans: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per span with its key and ``columns``, which must match across duplicates."""
    return spans.select(*SPAN_KEY, *columns).distinct()


def has_failed() -> Column:
    """Return whether a span's status is exactly ``ERROR``."""
    return col("span_status").eqNullSafe(ERROR_STATUS)


def _is_root() -> Column:
    return _text("parent_span_id") == ""


def _text(name: str) -> Column:
    return coalesce(name, lit("")).alias(name)


def _duration() -> Column:
    return finite_or_null(col("span_duration_ms")).alias("duration_ms")


def join_parent_spans(spans: DataFrame) -> DataFrame:
    """Left join each child span to its parent in the same trace."""
    deduped_df = deduplicate_spans(
        spans, "parent_span_id", "span_name", "span_status", _duration()
    )
    parents = deduped_df.select(
        "trace_id",
        col("span_id").alias("parent_span_id"),
        col("span_name").alias("parent_name"),
        col("span_status").alias("parent_status"),
        when(col("duration_ms") > 0, col("duration_ms")).alias("parent_ms"),
    )
    hot_keys = find_hot_keys(spans, _PARENT_KEY)
    children = deduped_df.filter(~_is_root())
    return salted_join(
        children, parents, _PARENT_KEY, "left", hot=hot_keys, spread_by="span_id"
    ).select(
        *SPAN_KEY,
        "span_name",
        "parent_span_id",
        col("parent_name").isNotNull().alias("parent_found"),
        "parent_name",
        "parent_status",
        (col("duration_ms") / col("parent_ms")).alias("share_of_parent"),
    )


def resolve_depths(spans: DataFrame) -> DataFrame:
    """Resolve each span's root and depth, or flag its parent chain as orphaned or cyclic.

    Uses pointer jumping: each unresolved span takes its current ancestor's pointer, so depth d
    needs about log2(d) iterations. Only the first iteration processes all spans; later ones
    process the unresolved spans and their targets. Each iteration resolves at least one span in
    every unresolved acyclic chain, so once progress stops, the rest are in or below a cycle.
    """
    pointers = deduplicate_spans(spans, "parent_span_id").select(
        *SPAN_KEY,
        when(_is_root(), col("span_id"))
        .otherwise(col("parent_span_id"))
        .alias("ancestor"),
        (~_is_root()).cast("long").alias("hops"),
        when(_is_root(), "rooted").alias("outcome"),
    )
    is_pending = col("outcome").isNull()
    updated = materialize(
        _advance_pointers(pointers, pointers, find_hot_keys(spans, _PARENT_KEY))
    )
    resolved = updated.filter(~is_pending)
    pending = materialize(updated.filter(is_pending))
    ancestor_keys = pending.select(
        "trace_id", col("ancestor").alias("span_id")
    ).distinct()
    targets = materialize(resolved.join(ancestor_keys, list(SPAN_KEY), "semi"))

    pending_count = pending.count()
    previous_count = None
    while pending_count not in (0, previous_count):
        hot_keys = find_hot_keys(
            pending, ["trace_id", "ancestor"], row_count=pending_count
        )
        updated = materialize(
            _advance_pointers(pending, targets.union(pending), hot_keys)
        )
        resolved = resolved.union(updated.filter(~is_pending))
        targets = targets.union(updated.filter(~is_pending))
        pending = updated.filter(is_pending)
        pending_count, previous_count = pending.count(), pending_count

    has_root = col("outcome") == "rooted"
    return resolved.union(pending).select(
        *SPAN_KEY,
        coalesce("outcome", lit("looped")).alias("outcome"),
        when(has_root, col("ancestor")).alias("root_span_id"),
        when(has_root, col("hops")).cast("int").alias("depth"),
    )


def _advance_pointers(
    pointers: DataFrame, targets: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Advance each pointer to its target's ancestor. A root points to itself."""
    lookup = targets.toDF(
        "trace_id", "ancestor", "next_ancestor", "next_hops", "next_outcome"
    )
    join_keys = ["trace_id", "ancestor"]
    is_orphaned = col("next_hops").isNull()
    return salted_join(
        pointers, lookup, join_keys, "left", hot=hot_keys, spread_by="span_id"
    ).select(
        *SPAN_KEY,
        col("next_ancestor").alias("ancestor"),
        (col("hops") + col("next_hops")).alias("hops"),
        when(is_orphaned, "orphaned").otherwise(col("next_outcome")).alias("outcome"),
    )


def _explode_self_and_parent_keys(spans: DataFrame, *columns: str) -> DataFrame:
    """Emit each span keyed by its own ID (``own``) and, unless it is a root, by its parent's ID.

    Grouping by the resulting ``node`` key combines a span with its children. Unlike a join, this
    allows partial aggregation before the shuffle, so parents with many children cause no skew.
    """
    node_ids = array_compact(array("span_id", nullif("parent_span_id", lit(""))))
    exploded_df = spans.select(
        "trace_id", *columns, posexplode(node_ids).alias("place", "node")
    )
    return exploded_df.withColumn("own", col("place") == 0)


def count_trace_shapes(spans: DataFrame) -> DataFrame:
    """Count traces and their duplicate rows, grouped by span, root and orphan counts."""
    counts = spans.groupBy(*SPAN_KEY, "parent_span_id").agg(count("*").alias("copies"))
    is_self = col("own")
    nodes = (
        _explode_self_and_parent_keys(
            counts.withColumn("is_root", _is_root()), "copies", "is_root"
        )
        .groupBy("trace_id", "node")
        .agg(
            bool_or(is_self).alias("arrived"),
            bool_or("is_root").alias("is_root"),
            count_if(~is_self).alias("children"),
            F.sum(when(is_self, col("copies") - 1)).alias("resent_rows"),
        )
    )
    traces = nodes.groupBy("trace_id").agg(
        count_if("arrived").alias("span_count"),
        count_if("is_root").alias("root_count"),
        F.sum(when(col("arrived"), 0).otherwise(col("children"))).alias("orphan_count"),
        F.sum("resent_rows").alias("resent_rows"),
    )
    return traces.groupBy("span_count", "root_count", "orphan_count").agg(
        count("*").alias("traces"), F.sum("resent_rows").alias("resent_rows")
    )


def compute_time_breakdown(spans: DataFrame) -> DataFrame:
    """Compute total time and self time (excluding direct children) per label and operation."""
    deduped_df = deduplicate_spans(
        spans, "parent_span_id", _text("failure_mode"), "span_name", _duration()
    )
    is_self = col("own")
    duration = col("duration_ms")
    nodes = (
        _explode_self_and_parent_keys(
            deduped_df.filter(duration >= 0), "failure_mode", "span_name", "duration_ms"
        )
        .groupBy("trace_id", "node")
        .agg(
            F.max(when(is_self, struct("failure_mode", "span_name", duration))).alias(
                "span"
            ),
            F.sum(when(is_self, 0.0).otherwise(duration)).alias("children_ms"),
        )
        .filter(col("span").isNotNull())
        .select("span.*", "children_ms")
    )
    totals = nodes.groupBy("failure_mode", "span_name").agg(
        count("*").alias("span_count"),
        F.sum(duration).alias("total_ms"),
        F.sum(greatest(duration - col("children_ms"), lit(0.0))).alias("own_ms"),
    )
    label_total = F.sum("own_ms").over(Window.partitionBy("failure_mode"))
    return totals.withColumn("own_share", try_divide("own_ms", label_total))


def find_status_violations(spans: DataFrame) -> DataFrame:
    """Find traces with a root and queries where either the root or a query failed, but not both."""
    deduped_df = deduplicate_spans(
        spans, "span_name", _is_root().alias("is_root"), has_failed().alias("failed")
    )
    is_failed = col("failed")
    is_query = col("span_name") == "db.query"
    traces = deduped_df.groupBy("trace_id").agg(
        bool_or(when(col("is_root"), is_failed)).alias("root_failed"),
        count_if(is_query).alias("db_spans"),
        count_if(is_query & is_failed).alias("failed_db_spans"),
        count_if((col("span_name") == "downstream.call") & is_failed).alias(
            "failed_calls"
        ),
    )
    return traces.filter("db_spans > 0 AND root_failed != (failed_db_spans > 0)")


def compute_peer_breakdown(spans: DataFrame) -> DataFrame:
    """Aggregate call volume, errors and duration per calling service, operation and peer."""
    group_cols = [_text("service"), "span_name", _text("peer_service")]
    deduped_df = deduplicate_spans(
        spans, *group_cols, has_failed().alias("failed"), _duration()
    )
    return deduped_df.groupBy("service", "span_name", "peer_service").agg(
        count("*").alias("span_count"),
        count_distinct("trace_id").alias("traces"),
        count_if("failed").alias("error_spans"),
        (count_if("failed") / count("*")).alias("error_share"),
        avg("duration_ms").alias("mean_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def compute_latency_quantiles(spans: DataFrame) -> DataFrame:
    """Estimate p50/p95/p99 latency per service, version and operation using mergeable sketches."""
    group_cols = [_text("service"), _text("service_version"), "span_name"]
    deduped_df = deduplicate_spans(
        spans, *group_cols, has_failed().alias("failed"), _duration()
    )
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        "duration_ms", list(percentiles.values()), SKETCH_ACCURACY
    )
    return (
        deduped_df.filter(col("duration_ms").isNotNull())
        .groupBy("service", "service_version", "span_name")
        .agg(
            count("*").alias("span_count"),
            count_if("failed").alias("error_spans"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def build_trace_documents(spans: DataFrame) -> DataFrame:
    """Build one row per trace with a ``spans`` array, sorted roots first and then by span ID."""
    cleaned_df = spans.withColumn(
        "span_duration_ms", finite_or_null(col("span_duration_ms"))
    )
    sortable_span = struct(~_is_root(), "span_id", struct(*SPAN_COLUMNS).alias("span"))
    sorted_spans = sort_array(collect_list(sortable_span))["span"].alias("spans")
    return (
        cleaned_df.select(*SPAN_COLUMNS)
        .distinct()
        .groupBy("trace_id")
        .agg(sorted_spans)
    )
