"""Test column expressions against hand-computed values. Malformed inputs are synthetic."""

import sys
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col

from faultsift.functions import codes, text
from faultsift.functions.measures import clip_and_round_measure
from faultsift.functions.statistics import correlation, deviation, slope
from faultsift.schemas import DOUBLE, TEXT, schema_of
from faultsift.session import create_local_dataframe
from tests.helpers import collect_rows
from tests.odd_tables import NO_BREAK


@pytest.fixture
def check(spark):
    def assert_expression_result(expression, expected, column="cell", data_type=TEXT):
        df = create_local_dataframe(
            spark, ([value] for value in expected), schema_of(**{column: data_type})
        )
        results = collect_rows(
            df.repartition(1).select(column, expression.alias("result"))
        )
        assert {row[column]: row["result"] for row in results} == expected

    return assert_expression_result


def test_null_markers_require_exact_match(check):
    expected = {None: None, "": None, "None": None, "#N/A N/A": None}
    check(text.or_null("cell"), expected | {"NONE": "NONE", " NA": " NA", " ": " "})


def test_number_parsing(check):
    valid = {"5": 5, "5.": 5, ".5": 0.5, "+5E-1": 0.5, " -12\t": -12, "1e308": 1e308}
    invalid = ["1d", "7f", "1_000", "12,5", "0x1p3", "Infinity", "nan", "1e999"]
    invalid += [".", "5e", "1 2"]
    blank_or_bad_padding = [f"7{NO_BREAK}", "7\x01", "", " ", None]
    check(text.number("cell"), valid | dict.fromkeys(invalid + blank_or_bad_padding))


def test_event_time_parses_epoch_seconds_and_milliseconds(check):
    def from_epoch(seconds):
        return datetime.fromtimestamp(seconds, timezone.utc)

    expected = {
        "9": from_epoch(9),
        f" 1772409600{NO_BREAK}": from_epoch(1772409600),
        "1772409600250": from_epoch(1772409600.25),
    }
    check(
        text.event_time("cell"),
        expected | dict.fromkeys(["17724096001", "-5", "1.5", "", None]),
    )


def test_whitespace_matches_unicode_property():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - set(separators)


def test_tokenize_splits_on_all_unicode_whitespace(check):
    expected = {
        f"{space}a{space}{space}é🔁{space}": ["a", "é🔁"] for space in text.WHITE_SPACE
    }
    long_text = "é " * 50_000
    check(
        text.tokenize("cell"),
        expected | {"a\x1fb": ["a\x1fb"], long_text: ["é"] * 50_000},
    )


def test_signature_masks_only_tokens_with_ascii_digits(check):
    expected = {
        "p99=7ms  ok 1 2x": "<*> ok <*> <*>",
        "٣ apples": "٣ apples",
        "v2": "<*>",
    }
    check(text.signature("cell"), expected)


def test_episode_id_parsing(check):
    check(
        codes.parse_episode_number("cell"),
        {"ep_00077_A_B": 77, "ep_123_A": None, "ep_00077_": None},
    )
    expected = {
        "ep_00077_A_B": "A_B",
        "ep_00077_LS": "LATENCY_SPIKE",
        " ep_00077_A": None,
    }
    check(codes.parse_episode_label("cell"), expected)


def test_breaker_thresholds_are_strict(check):
    expected = {0.2: 0, 0.21: 1, 0.4: 1, 0.41: 2, None: -1}
    check(codes.expected_breaker_code(col("cell")), expected, data_type=DOUBLE)


def test_measures_are_clipped_then_rounded_half_even(check):
    expected_rates = {0.12345: 0.1234, 0.12355: 0.1236, -0.1: 0, 1.5: 1, None: None}
    check(clip_and_round_measure("error_rate"), expected_rates, "error_rate", DOUBLE)
    check(
        clip_and_round_measure("queue_lag"),
        {0.5: 0, 1.5: 2, 2.5: 2, 1e308: 1e308},
        "queue_lag",
        DOUBLE,
    )
    check(
        clip_and_round_measure("rps"),
        {2.675: 2.68, 2.665: 2.66, 1e308: 1e308},
        "rps",
        DOUBLE,
    )


def test_constant_column_has_zero_deviation_zero_slope_and_null_correlation(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "double(id) AS time", "0.1D AS flat"
    )
    summary_df = df.agg(
        deviation("flat"), slope("flat", "time"), correlation(col("flat"), col("time"))
    )
    assert tuple(summary_df.first()) == (0.0, 0.0, None)
