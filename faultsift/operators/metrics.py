"""Operators for casting, cleaning and standardizing metric samples.

A *step* is one episode at one elapsed time. Agents can resend steps, so deduplication keeps the
first row received.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    lit,
    min_by,
    size,
    timestamp_seconds,
    try_subtract,
    unix_millis,
    when,
    zip_with,
)

from faultsift.functions.measures import out_of_range, clip_and_round_measure
from faultsift.functions.statistics import finite_or_null
from faultsift.functions.text import event_time, number, or_null, time_unit
from faultsift.operators.columns import split_codegen_methods, require_columns
from faultsift.operators.dedupe import keep_first
from faultsift.operators.skew import (
    find_hot_keys_from_counts,
    salted_join,
    prefilter_by_bloom_filter,
)
from faultsift.schemas import (
    MEASURES,
    METRIC_COLUMNS,
    METRIC_NUMERIC_COLUMNS,
    METRIC_TEXT_COLUMNS,
)
from faultsift.session import materialize

STEP_KEY = ("episode_id", "elapsed_s")

# Maps each metric column of the narrow (compact) feed to its equivalent in the wide feed.
COMMON_COLUMN_MAP = {
    "p50_latency_ms": "p50_latency",
    "p99_latency_ms": "p99_latency",
    "heap_mb": "heap_mb",
    "gc_pause_ms": "gc_pause_p99",
    "error_rate": "error_rate",
    "cache_miss_rate": "cache_miss_rate",
    "db_p99_ms": "db_p99",
    "cpu_pct": "cpu_utilization",
}

_MAX_EPOCH_SECONDS = 9_999_999_999


def cast_metrics(raw_df: DataFrame) -> DataFrame:
    """Convert missing metric values to null and cast numeric columns; leave other columns as is."""
    parsers = {
        **dict.fromkeys(METRIC_TEXT_COLUMNS, or_null),
        **dict.fromkeys(METRIC_NUMERIC_COLUMNS, number),
    }
    return raw_df.withColumns(
        {name: parsers[name](name) for name in raw_df.columns if name in parsers}
    )


def select_typed_samples(
    raw_df: DataFrame,
    columns: Sequence[str] = METRIC_COLUMNS,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Select and cast the required columns and any ``optional`` columns that are present.

    The required columns are ``ingest_seq``, the step key, the label and ``columns``.
    """
    required = {"ingest_seq", *STEP_KEY, "failure_mode", *columns}
    require_columns(raw_df, required, "The metric table")
    return cast_metrics(
        raw_df.select(
            *(name for name in raw_df.columns if name in {*required, *optional})
        )
    )


def deduplicate_steps(samples_df: DataFrame, order_by: str) -> DataFrame:
    """Keep the first row per step, labelled or not, and count its duplicates in ``repeats``."""
    return keep_first(
        samples_df.dropna(subset=STEP_KEY), STEP_KEY, order_by, repeats=count("*") - 1
    )


def filter_labelled_steps(steps_df: DataFrame) -> DataFrame:
    """Filter the output of ``deduplicate_steps`` to labelled rows and drop ``repeats``."""
    return steps_df.filter(col("failure_mode").isNotNull()).drop("repeats")


def deduplicate_and_filter_steps(samples_df: DataFrame, order_by: str) -> DataFrame:
    """Keep the first row per step, and only then drop unlabelled steps."""
    return filter_labelled_steps(deduplicate_steps(samples_df, order_by))


def clean_metrics(
    raw_df: DataFrame, columns: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """Return one typed, labelled row per step. Only ``columns`` are read, parsed and shuffled."""
    return deduplicate_and_filter_steps(
        select_typed_samples(raw_df, columns), "ingest_seq"
    )


def get_episode_labels(steps_df: DataFrame) -> DataFrame:
    """Return each episode with the label of its earliest cleaned step."""
    return steps_df.groupBy("episode_id").agg(
        min_by("failure_mode", "elapsed_s").alias("failure_mode")
    )


def find_dropped_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that ``clean_metrics`` drops, with the reason for each.

    Duplicates also report the ``ingest_seq`` of the step's first row and how many measures differ
    from it. Measures are shuffled and parsed only for steps that have duplicates.
    """
    parsed_df = raw_df.withColumns(
        {"episode_id": or_null("episode_id"), "elapsed_s": number("elapsed_s")}
    )
    reason = when(col("episode_id").isNull(), "no_episode").when(
        col("elapsed_s").isNull(), "no_elapsed"
    )
    null_key_df = parsed_df.select("ingest_seq", reason.alias("reason")).dropna()

    valid_key_df = parsed_df.dropna(subset=STEP_KEY)
    steps_df = valid_key_df.groupBy(*STEP_KEY).agg(
        F.min("ingest_seq").alias("first_ingest_seq"),
        min_by(or_null("failure_mode").isNull(), "ingest_seq").alias("unlabelled"),
        count("*").alias("copies"),
    )
    flagged_steps_df = materialize(steps_df.filter("unlabelled OR copies > 1"))
    unlabelled_df = flagged_steps_df.filter("unlabelled").select(
        col("first_ingest_seq").alias("ingest_seq"), lit("no_label").alias("reason")
    )

    hot_keys = find_hot_keys_from_counts(flagged_steps_df, STEP_KEY, col("copies"))
    salt_options = {"hot": hot_keys, "spread_by": "ingest_seq"}
    readings = array(*map(number, MEASURES)).alias("readings")
    duplicate_keys_df = flagged_steps_df.filter("copies > 1")
    candidates_df = prefilter_by_bloom_filter(
        valid_key_df, duplicate_keys_df.select(*STEP_KEY)
    )
    matched_df = salted_join(
        candidates_df, duplicate_keys_df, STEP_KEY, "inner", **salt_options
    )
    readings_df = materialize(
        matched_df.select(*STEP_KEY, "ingest_seq", "first_ingest_seq", readings)
    )
    is_first = col("ingest_seq") == col("first_ingest_seq")
    first_df = readings_df.filter(is_first).select(
        *STEP_KEY, col("readings").alias("first_readings")
    )
    matches = zip_with(
        "readings", "first_readings", lambda value, first: value.eqNullSafe(first)
    )
    duplicates_df = salted_join(
        readings_df.filter(~is_first), first_df, STEP_KEY, "inner", **salt_options
    ).select(
        "ingest_seq",
        lit("repeat").alias("reason"),
        "first_ingest_seq",
        size(array_remove(matches, True)).alias("differing_measures"),
    )
    return duplicates_df.unionByName(
        null_key_df.union(unlabelled_df), allowMissingColumns=True
    )


def build_time_axis(raw_df: DataFrame) -> DataFrame:
    """Compute each cleaned step's event time, offset from the episode start and clock drift."""
    timestamped_df = raw_df.withColumns(
        {"time_unit": time_unit("timestamp"), "event_time": event_time("timestamp")}
    )
    steps_df = materialize(
        clean_metrics(timestamped_df, ["time_unit", "event_time"]).drop("failure_mode")
    )
    starts_df = steps_df.groupBy("episode_id").agg(
        F.min("event_time").alias("start"), count("*").alias("step_count")
    )
    hot_keys = find_hot_keys_from_counts(starts_df, ["episode_id"], col("step_count"))
    rebuilt_elapsed_s = (unix_millis("event_time") - unix_millis("start")) / 1000
    joined_df = salted_join(
        steps_df,
        starts_df,
        ["episode_id"],
        "inner",
        hot=hot_keys,
        spread_by="elapsed_s",
    )
    return joined_df.select(
        *STEP_KEY,
        "time_unit",
        "event_time",
        rebuilt_elapsed_s.alias("rebuilt_elapsed_s"),
        F.round(rebuilt_elapsed_s - col("elapsed_s"), 3).alias("drift_s"),
    )


def clip_and_round(steps_df: DataFrame) -> DataFrame:
    """Clip each measure to its valid range, round it, and count out-of-range values per step."""
    return steps_df.select(
        *STEP_KEY,
        *(clip_and_round_measure(name).alias(name) for name in MEASURES),
        split_codegen_methods(sum(map(out_of_range, MEASURES))).alias("clipped_values"),
    )


def union_feeds(raw_df: DataFrame, compact_df: DataFrame) -> DataFrame:
    """Union the cleaned wide feed with all rows of the narrow feed under a common schema."""
    id_columns = [
        "episode_id",
        "failure_mode",
        "service",
        col("elapsed_s").cast("double"),
    ]
    timestamped_df = raw_df.withColumn("event_time", event_time("timestamp"))
    wide_columns = [
        "service",
        "event_time",
        "circuit_breaker_state",
        *COMMON_COLUMN_MAP.values(),
    ]
    wide_df = clean_metrics(timestamped_df, wide_columns).select(
        lit("full").alias("feed"),
        *id_columns,
        "event_time",
        *(col(measure).alias(name) for name, measure in COMMON_COLUMN_MAP.items()),
        "circuit_breaker_state",
    )
    # Narrow feed timestamps mix units: start time in seconds plus elapsed time in milliseconds.
    epoch_s = try_subtract("timestamp", col("elapsed_s").cast("long") * 999)
    narrow_df = compact_df.select(
        lit("compact").alias("feed"),
        *id_columns,
        timestamp_seconds(when(epoch_s.between(0, _MAX_EPOCH_SECONDS), epoch_s)).alias(
            "event_time"
        ),
        *(finite_or_null(col(name)).alias(name) for name in COMMON_COLUMN_MAP),
    )
    return wide_df.unionByName(narrow_df, allowMissingColumns=True)
