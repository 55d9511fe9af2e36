"""Parse landed text lines. Each is validated independently, so malformed lines affect no others.

Each parser takes ``landing_lines`` rows and adds its feed's columns and a ``reason`` column, which
is null for valid records and contains the rejection reason otherwise.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, VariantType

from faultsift.functions.statistics import finite_or_null
from faultsift.functions.text import event_time, number, or_null
from faultsift.operators.columns import with_pushdown_barrier
from faultsift.operators.logs import fill_missing_log_values
from faultsift.operators.metrics import cast_metrics
from faultsift.schemas import (
    BOOLEAN,
    DOUBLE,
    LOG_COLUMNS,
    LONG,
    METRIC_COLUMNS,
    NESTED_SPAN_SCHEMA,
    SPAN_COLUMNS,
    TABLE_SCHEMAS,
    TEXT,
    schema_of,
)

CSV_FEEDS = {"metrics": METRIC_COLUMNS, "logs": LOG_COLUMNS, "spans": SPAN_COLUMNS}
TRACE_COLUMNS = tuple(TABLE_SCHEMAS["trace_trees"].fieldNames())

QUARANTINE_SCHEMA = schema_of(
    line_seq=LONG, feed=TEXT, file_name=TEXT, line=TEXT, reason=TEXT
)

_HEADER_PREFIX = "episode_id,"

# A fully quoted field with inner quotes doubled, or one without quotes.
# Possessive quantifiers prevent backtracking.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# The JSON value types accepted for each declared field type, using Spark's type names.
_JSON_TYPES = {
    TEXT: "STRING",
    BOOLEAN: "BOOLEAN",
    LONG: "BIGINT",
    DOUBLE: "BIGINT|DECIMAL|DOUBLE",
}


def is_skipped() -> Column:
    """Match null, empty and CSV header lines, which count as neither valid nor corrupt."""
    is_header = col("feed").isin(*CSV_FEEDS) & col("line").startswith(_HEADER_PREFIX)
    return col("line").isNull() | (col("line") == "") | is_header


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records of a parsed feed, including ``line_seq``."""
    return parsed.filter(col("reason").isNull()).drop(
        "feed", "file_name", "line", "reason"
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines of a parsed feed as quarantine rows."""
    return parsed.filter(col("reason").isNotNull()).select(
        *QUARANTINE_SCHEMA.fieldNames()
    )


def parse_csv(lines: DataFrame, feed: str) -> DataFrame:
    """Split the well-formed lines of a CSV feed into its declared columns, all as strings.

    ``from_csv`` would repair stray and unclosed quotes instead of rejecting them.
    """
    return _split(_filter_feed_lines(lines, feed), feed)


def _split(lines: DataFrame, feed: str) -> DataFrame:
    columns, line = CSV_FEEDS[feed], col("line")
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        transform(raw_fields, _unquote),
    )
    field_count_matches = f"size(_fields) = {len(columns)}"
    return with_pushdown_barrier(lines, "_fields", fields).selectExpr(
        *lines.columns,
        *(f"get(_fields, {index}) AS `{name}`" for index, name in enumerate(columns)),
        f"IF({field_count_matches}, NULL, 'not {len(columns)} well-formed CSV fields') AS reason",
    )


def parse_metrics(lines: DataFrame) -> DataFrame:
    """Parse typed metric records. Unparseable values become null without rejecting the line."""
    return cast_metrics(parse_csv(lines, "metrics"))


def parse_logs(lines: DataFrame) -> DataFrame:
    """Parse logs, fill missing values and add ``event_time``. Episode ID and time are required."""
    return _parse_log_lines(_filter_feed_lines(lines, "logs"))


def _parse_log_lines(lines: DataFrame) -> DataFrame:
    records = fill_missing_log_values(_split(lines, "logs")).withColumn(
        "event_time", event_time("timestamp")
    )
    rejection_rules = {
        "no episode": col("episode_id") == "",
        "no time": col("event_time").isNull(),
    }
    return _with_rejection_reason(records, rejection_rules)


def parse_spans(lines: DataFrame) -> DataFrame:
    """Parse typed span records and add ``event_time``. Trace ID and span ID are required."""
    return _parse_span_lines(_filter_feed_lines(lines, "spans"))


def _parse_span_lines(lines: DataFrame) -> DataFrame:
    column_exprs = {name: or_null(name) for name in SPAN_COLUMNS}
    column_exprs.update(
        {name: number(name) for name in ("elapsed_s", "span_duration_ms")}
    )
    column_exprs["event_time"] = event_time("timestamp")
    records = _split(lines, "spans").withColumns(column_exprs)
    rejection_rules = {
        "no trace id": col("trace_id").isNull(),
        "no span id": col("span_id").isNull(),
    }
    return _with_rejection_reason(records, rejection_rules)


def parse_traces(lines: DataFrame) -> DataFrame:
    """Parse nested traces from JSON Lines, with attribute values as strings.

    Fields are first read as variants to preserve their JSON types. A type mismatch in the ID,
    timestamp or span list rejects the line; any other mismatched field becomes null. Duplicate
    keys resolve to the last value, which Spark supports only through a session-level setting.
    """
    return _parse_trace_lines(_filter_feed_lines(lines, "traces"))


def _parse_trace_lines(lines: DataFrame) -> DataFrame:
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = with_pushdown_barrier(
        lines, "items", _parse_json_with_sentinel(TRACE_COLUMNS)
    )
    has_sentinel = (size("items") == 2) & (get("items", 1)["_seal"] == xxhash64("line"))
    document = get("items", 0)
    parsed = with_pushdown_barrier(
        parsed, "objects", document.spans.try_cast("array<map<string,variant>>")
    )

    def cast_span(span: Column) -> Column:
        return struct(
            *(
                _cast_variant(span[field.name], field.dataType).alias(field.name)
                for field in NESTED_SPAN_SCHEMA
            )
        )

    column_exprs = {
        field.name: _cast_variant(document[field.name], field.dataType)
        for field in TABLE_SCHEMAS["trace_trees"]
        if field.name != "spans"
    }
    records = parsed.withColumns(
        {**column_exprs, "spans": transform("objects", cast_span)}
    )
    all_objects = forall("objects", lambda span: span.isNotNull()).eqNullSafe(True)
    rejection_rules = {
        "not one JSON object": ~has_sentinel.eqNullSafe(True) | document.isNull(),
        "no trace id": coalesce("trace_id", lit("")) == "",
        "timestamp is no integer": _is_present(document.timestamp)
        & col("timestamp").isNull(),
        "spans are no array of objects": _is_present(document.spans) & ~all_objects,
    }
    validated_df = _with_rejection_reason(
        records.withColumn("reason", lit(None)), rejection_rules
    )
    return validated_df.select(*lines.columns, *TRACE_COLUMNS, "reason")


PARSERS = {
    "metrics": parse_metrics,
    "logs": parse_logs,
    "spans": parse_spans,
    "traces": parse_traces,
}


def reject_unknown_feeds(lines: DataFrame) -> DataFrame:
    """Return quarantine rows for lines whose feed has no parser."""
    unknown_feed_df = lines.filter(~col("feed").isin(*PARSERS) & ~is_skipped())
    return rejected(unknown_feed_df.withColumn("reason", lit("unknown feed")))


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Find all lines rejected by ``PARSERS`` or ``reject_unknown_feeds`` in a single scan.

    Every row goes through every parser, but its text is set to null for other feeds' parsers.
    """
    validators = {
        "metrics": partial(_split, feed="metrics"),
        "logs": _parse_log_lines,
        "spans": _parse_span_lines,
        "traces": _parse_trace_lines,
    }
    unknown_feed_reason = when(~col("feed").isin(*validators), "unknown feed")
    df = lines.filter(~is_skipped()).withColumns(
        {"_line": col("line"), "_reason": unknown_feed_reason}
    )
    for feed, validate in validators.items():
        matches_feed = col("feed") == feed
        validated_df = validate(df.withColumn("line", when(matches_feed, col("_line"))))
        reason = when(matches_feed, col("reason")).otherwise(col("_reason"))
        df = validated_df.withColumn("_reason", reason).select(*df.columns)
    return rejected(df.withColumns({"line": col("_line"), "reason": col("_reason")}))


def _filter_feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    return lines.filter((col("feed") == feed) & ~is_skipped())


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _with_rejection_reason(
    records: DataFrame, rejection_rules: dict[str, Column]
) -> DataFrame:
    reasons = (when(condition, reason) for reason, condition in rejection_rules.items())
    return records.withColumn("reason", coalesce("reason", *reasons))


def _parse_json_with_sentinel(field_names: Sequence[str]) -> Column:
    """Parse ``[line, {"_seal": hash of the line}]``.

    Spark's JSON parser ignores trailing content after a document. The sentinel is parsed as the
    second of two items only if the line contains exactly one JSON value.
    """
    sentinel = xxhash64("line").cast("string")
    wrapped_json = concat(lit("["), "line", lit(',{"_seal":'), sentinel, lit("}]"))
    item_schema = schema_of(**dict.fromkeys(field_names, VariantType()), _seal=LONG)
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return from_json(wrapped_json, ArrayType(item_schema), strict_options)


def _is_present(variant: Column) -> Column:
    return variant.isNotNull() & ~is_variant_null(variant)


def _cast_variant(variant: Column, dtype: DataType) -> Column:
    """Cast a variant to ``dtype``, returning null if its JSON type does not match."""
    if dtype not in _JSON_TYPES:
        return variant.try_cast(dtype)
    type_matches = schema_of_variant(variant).rlike(rf"\A(?:{_JSON_TYPES[dtype]})")
    return when(
        type_matches,
        (
            finite_or_null(variant.try_cast(dtype))
            if dtype == DOUBLE
            else variant.try_cast(dtype)
        ),
    )
