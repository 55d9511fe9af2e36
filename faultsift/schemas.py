"""Column lists and declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The columns of a metric file, in file order.
METRIC_COLUMNS = (
    "episode_id",
    "failure_mode",
    "service",
    "source",
    "elapsed_s",
    "timestamp",
    "active_connections",
    "cache_hit_rate",
    "cache_miss_rate",
    "circuit_breaker_state",
    "cpu_saturation",
    "cpu_utilization",
    "db_connection_pool",
    "db_connection_wait",
    "db_p99",
    "disk_read_latency",
    "disk_write_latency",
    "error_rate",
    "gc_pause_p99",
    "heap_mb",
    "http_4xx_rate",
    "http_5xx_rate",
    "iops_utilization",
    "memory_utilization",
    "network_errors",
    "p50_latency",
    "p95_latency",
    "p99_latency",
    "queue_lag",
    "retry_count_per_request",
    "rps",
    "thread_pool_queue",
    "upstream_timeout_rate",
)
METRIC_TEXT_COLUMNS = (
    "episode_id",
    "failure_mode",
    "service",
    "source",
    "circuit_breaker_state",
)
METRIC_NUMERIC_COLUMNS = tuple(
    name for name in METRIC_COLUMNS if name not in METRIC_TEXT_COLUMNS
)
MEASURES = tuple(
    name for name in METRIC_NUMERIC_COLUMNS if name not in ("elapsed_s", "timestamp")
)

# The columns of a log file, in file order.
LOG_COLUMNS = (
    "episode_id",
    "failure_mode",
    "service",
    "elapsed_s",
    "timestamp",
    "log_level",
    "exception_type",
    "log_message",
)

NESTED_SPAN_SCHEMA = schema_of(
    trace_id=TEXT,
    span_id=TEXT,
    parent_span_id=TEXT,
    operation=TEXT,
    service=TEXT,
    start_offset_ms=DOUBLE,
    duration_ms=DOUBLE,
    status=TEXT,
    attributes=MapType(TEXT, TEXT),
)

LANDED_LINE_SCHEMA = schema_of(line_seq=LONG, feed=TEXT, file_name=TEXT, line=TEXT)

TABLE_SCHEMAS = {
    "metric_samples": schema_of(ingest_seq=LONG, **dict.fromkeys(METRIC_COLUMNS, TEXT)),
    "log_lines": schema_of(ingest_seq=LONG, **dict.fromkeys(LOG_COLUMNS, TEXT)),
    "trace_spans": schema_of(
        episode_id=TEXT,
        failure_mode=TEXT,
        service=TEXT,
        elapsed_s=INT,
        timestamp=LONG,
        span_id=TEXT,
        parent_span_id=TEXT,
        span_name=TEXT,
        db_operation_type=TEXT,
        span_duration_ms=DOUBLE,
        span_status=TEXT,
        peer_service=TEXT,
        service_version=TEXT,
        trace_id=TEXT,
    ),
    "trace_trees": schema_of(
        trace_id=TEXT,
        timestamp=LONG,
        service=TEXT,
        failure_mode=TEXT,
        gc_event=BOOLEAN,
        spans=ArrayType(NESTED_SPAN_SCHEMA),
    ),
    "compact_metrics": schema_of(
        episode_id=TEXT,
        failure_mode=TEXT,
        service=TEXT,
        elapsed_s=INT,
        timestamp=LONG,
        p50_latency_ms=DOUBLE,
        p99_latency_ms=DOUBLE,
        heap_mb=DOUBLE,
        gc_pause_ms=DOUBLE,
        error_rate=DOUBLE,
        cache_miss_rate=DOUBLE,
        db_p99_ms=DOUBLE,
        cpu_pct=DOUBLE,
    ),
    "landing_lines": LANDED_LINE_SCHEMA,
    "unlabelled_lines": LANDED_LINE_SCHEMA,
    "http_requests": schema_of(
        ingest_seq=LONG,
        ts=TIMESTAMP,
        method=TEXT,
        route=TEXT,
        path=TEXT,
        code=INT,
        duration_ms=LONG,
    ),
    "task_runs": schema_of(ts=TIMESTAMP, status=TEXT, duration_ms=LONG),
    "past_diagnoses": schema_of(
        episode_id=TEXT, model=TEXT, split=TEXT, failure_mode=TEXT, predicted_mode=TEXT
    ),
    "log_templates": schema_of(template_id=LONG, template=TEXT, trained_lines=LONG),
    "known_templates": schema_of(template_id=LONG),
    "mode_defaults": schema_of(failure_mode=TEXT, log_level=TEXT, exception_type=TEXT),
}

SPAN_COLUMNS = tuple(TABLE_SCHEMAS["trace_spans"].fieldNames())
