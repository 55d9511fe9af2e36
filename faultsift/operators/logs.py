"""Operators for cleaning log lines, parsing their fields and building the evidence table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    upper,
)

from faultsift.functions.codes import exception_code, severity
from faultsift.functions.text import (
    has_tokens,
    fill_missing_text,
    normalize_whitespace,
    trim_whitespace,
)
from faultsift.operators.columns import with_pushdown_barrier, require_columns
from faultsift.operators.ordered import with_row_numbers
from faultsift.schemas import LOG_COLUMNS
from faultsift.templates.matching import TemplateMatcher

_SPACE_AND_FIELD = r" (\w++=[^ ]*+)"
_QUANTITY = r"\A(-?\d++(?:\.\d++)?+)[A-Za-z%]*+\z"
_QUOTED_P99 = r"p99=(?U:(?<!\Sp99=))(\d{1,15})ms(?U:(?!\S))"


def fill_missing_log_values(raw_df: DataFrame) -> DataFrame:
    """Replace missing values in the log columns with empty strings."""
    require_columns(raw_df, LOG_COLUMNS, "The log table")
    return raw_df.withColumns({name: fill_missing_text(name) for name in LOG_COLUMNS})


def deduplicate_logs(logs_df: DataFrame, order_by: str = "ingest_seq") -> DataFrame:
    """Deduplicate on all log columns, keeping the earliest line; ``repeats`` counts the rest."""
    repeat_count = (count("*") - 1).alias("repeats")
    unique_df = logs_df.groupBy(*LOG_COLUMNS).agg(
        F.min(order_by).alias(order_by), repeat_count
    )
    return unique_df.select(order_by, *LOG_COLUMNS, "repeats")


def normalize_logs(logs_df: DataFrame) -> DataFrame:
    """Normalize null-filled log lines and add ``severity`` and ``exception_code``.

    The level, exception type and message are trimmed, and the level is uppercased.
    """
    return logs_df.withColumns(
        {
            "log_level": upper(trim_whitespace("log_level")),
            "exception_type": trim_whitespace("exception_type"),
            "log_message": trim_whitespace("log_message"),
        }
    ).withColumns(
        {
            "severity": severity(col("log_level")),
            "exception_code": exception_code(col("exception_type")),
        }
    )


def clean_logs(raw_df: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Fill nulls and normalize logs, deduplicating before trimming unless ``keep_repeats``."""
    logs_df = fill_missing_log_values(raw_df)
    return normalize_logs(logs_df if keep_repeats else deduplicate_logs(logs_df))


def get_non_blank_lines(raw_df: DataFrame) -> DataFrame:
    """Return normalized log lines with a non-blank message, including duplicates."""
    return normalize_logs(
        fill_missing_log_values(raw_df).filter(has_tokens(col("log_message")))
    )


def summarize_log_episodes(
    logs_df: DataFrame, order_by: str = "ingest_seq"
) -> DataFrame:
    """Return one row per episode with the label of its earliest line and its ``line_count``."""
    return logs_df.groupBy("episode_id").agg(
        min_by("failure_mode", order_by).alias("failure_mode"),
        count("*").alias("line_count"),
    )


def extract_message_fields(logs_df: DataFrame) -> DataFrame:
    """Explode messages into one row per ``name=value`` token, parsing any number and unit."""
    padded_message = concat(lit(" "), normalize_whitespace("log_message"))
    matches = regexp_extract_all(padded_message, lit(_SPACE_AND_FIELD), 1)
    fields_df = logs_df.select(
        "ingest_seq", posexplode(matches).alias("place", "field")
    )
    fields_df = with_pushdown_barrier(fields_df, "halves", split("field", "=", 2))
    field_text = col("halves")[1]
    numeric_text = nullif(regexp_extract(field_text, _QUANTITY, 1), lit(""))
    return fields_df.select(
        "ingest_seq",
        (col("place") + 1).alias("field_no"),
        col("halves")[0].alias("field_name"),
        field_text.alias("field_text"),
        numeric_text.cast("double").alias("field_value"),
        substr(field_text, length(numeric_text) + 1).alias("unit"),
    )


def extract_quoted_p99(message: Column) -> Column:
    """Return the milliseconds from a message's first ``p99=...ms`` token, or null if absent."""
    return regexp_extract(message, _QUOTED_P99, 1).try_cast("long")


def build_log_evidence(logs_df: DataFrame, matcher: TemplateMatcher) -> DataFrame:
    """Number each episode's cleaned log lines and match them to templates.

    Lines are ordered by timestamp string, then by ingestion order. The output has one row per
    line rather than one array per episode, so episode length is not limited.
    """
    order_by = ["timestamp", "ingest_seq"]
    projected_df = logs_df.select("episode_id", *order_by, "log_message")
    numbered_df = with_row_numbers(projected_df, ["episode_id"], order_by, "line_no")
    return matcher.match(numbered_df).select(
        "episode_id",
        "line_no",
        "ingest_seq",
        col("log_message").alias("raw_line"),
        "template_id",
    )
