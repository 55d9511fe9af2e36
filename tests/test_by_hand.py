"""Test audits, reports and trace diagnostics on synthetic rows against hand-computed results."""

from datetime import datetime, timedelta, timezone
from math import nan

import pytest

from faultsift.catalog import QUERIES
from tests.helpers import assert_same_rows, collect_rows, write_tables


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(name, expected, **tables):
        result_df = QUERIES[name](spark, write_tables(tmp_path / name, **tables))
        expected_rows = [
            dict(zip(result_df.columns, row, strict=True)) for row in expected
        ]
        assert_same_rows(collect_rows(result_df), expected_rows)

    return assert_query_result


def rows(columns, *values, **constants):
    return [
        {**constants, **dict(zip(columns.split(), row, strict=True))} for row in values
    ]


def make_steps(columns, *values):
    records = rows(columns, *values, episode_id="e", failure_mode="NONE")
    return [{"elapsed_s": str(index), **row} for index, row in enumerate(records)]


def at(seconds):
    return datetime(2026, 3, 2, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def test_signature_bounds_are_strict(check):
    spike_rows = rows(
        "heap_mb p50_latency_ms p99_latency_ms gc_pause_ms",
        (100, 10, 10, 1),
        (100, 10, 50, 5),
        (180, 0, 10, 1),
        (180, 10, 50, 5),
        (nan, None, None, 9),
        failure_mode="LATENCY_SPIKE",
    )
    stampede_rows = rows(
        "heap_mb cache_miss_rate db_p99_ms",
        (7, 0.8, 30),
        (9, 0.9, 20),
        failure_mode="CACHE_STAMPEDE",
    )
    expected = [
        ("LATENCY_SPIKE", "heap_flat", 40.0, 40.0, "failed"),
        ("LATENCY_SPIKE", "tail_ratio", 5.0, 5.0, "failed"),
        ("LATENCY_SPIKE", "heap_p99_corr", 0.0, 0.4, "passed"),
        ("LATENCY_SPIKE", "gc_p99_corr", 1.0, 0.3, "passed"),
        ("CACHE_STAMPEDE", "miss_floor", 0.8, 0.8, "failed"),
        ("CACHE_STAMPEDE", "miss_db_corr", -1.0, 0.35, "failed"),
        ("CACHE_STAMPEDE", "heap_flat", 1.0, 40.0, "passed"),
    ]
    check("failure_signature_job", expected, compact_metrics=spike_rows + stampede_rows)
    skipped = [
        (label, name, None, bound, "skipped") for label, name, _, bound, _ in expected
    ]
    check(
        "failure_signature_job",
        skipped,
        compact_metrics=[{"failure_mode": "latency_spike"}],
    )


DIAGNOSES = rows(
    "episode_id split failure_mode predicted_mode",
    *[("1", "test", "A", "A")] * 2,
    ("2", "test", "A", "A"),
    ("3", "test", "A", "RETIRED"),
    ("4", "test", "B", "A"),
    ("5", "test", "B", None),
    ("6", "train", "B", "B"),
    model="m",
)


def test_dead_time_counts_only_direct_children(check):
    def make_trace(trace_id, *spans):
        return {
            "trace_id": trace_id,
            "spans": rows("span_id parent_span_id duration_ms", *spans),
        }

    traces = [
        *[make_trace("just stalled", ("r", "", 55.01), ("a", "r", 35), ("b", "a", 99))]
        * 2,
        make_trace("just healthy", ("a", "r", 35), ("b", "r", nan), ("r", None, 55)),
        make_trace("slow child", ("r", None, 100), ("a", "r", 35.5)),
        make_trace("overrun", ("r", None, 1), ("a", "r", 3)),
        make_trace("two roots", ("r", None, 50), ("s", "", 50)),
        make_trace("no duration", ("r", None, None)),
    ]
    expected = [
        ("just stalled", None, None, 55.01, 1, 35.0, 20.01, True),
        ("just healthy", None, None, 55.0, 2, 35.0, 20.0, False),
        ("slow child", None, None, 100.0, 1, 35.5, 64.5, False),
        ("overrun", None, None, 1.0, 1, 3.0, -2.0, False),
    ]
    check("trace_dead_time", expected, trace_trees=traces)


def test_slow_query_must_start_after_cache_miss(check):
    spans = rows(
        "operation start_offset_ms duration_ms attributes",
        ("db_query", 6, 36, [("db.rows_examined", "7")]),
        ("cache_lookup", 5, 1, [("cache.result", "MISS")]),
        ("db_query", 5, 90, [("db.rows_examined", "100")]),
        ("db_query", 9, 35, None),
    )
    traces = [
        {"trace_id": "t", "spans": spans},
        {"trace_id": "none", "spans": spans[1:]},
    ]
    check("cache_miss_slow_query", [("t", None, None, 1, 36.0, 7)], trace_trees=traces)


SPANS = rows(
    "trace_id span_id parent_span_id span_name span_status span_duration_ms",
    ("t", "root", "", "HTTP request", "error", 10),
    *[("t", "call", "root", "downstream.call", "ERROR", 0)] * 2,
    ("t", "query", "call", "db.query", "ERROR", 4),
    ("u", "stray", "root", "db.query", "ERROR", 1),
    ("u", "loop", "loop", "cache.get", "OK", 2),
    ("u", "below", "loop", "cache.get", "OK", 3),
)


def test_span_depths(check):
    expected = [
        ("t", "root", "rooted", "root", 0),
        ("t", "call", "rooted", "root", 1),
        ("t", "query", "rooted", "root", 2),
        ("u", "stray", "orphaned", None, None),
        ("u", "loop", "looped", None, None),
        ("u", "below", "looped", None, None),
    ]
    check("span_depths", expected, trace_spans=SPANS)


def test_parent_links_trace_shapes_and_status_propagation(check):
    expected_links = [
        ("t", "call", "downstream.call", "root", True, "HTTP request", "error", 0.0),
        ("t", "query", "db.query", "call", True, "downstream.call", "ERROR", None),
        ("u", "stray", "db.query", "root", False, None, None, None),
        ("u", "loop", "cache.get", "loop", True, "cache.get", "OK", 1.0),
        ("u", "below", "cache.get", "loop", True, "cache.get", "OK", 1.5),
    ]
    check("span_parent_links", expected_links, trace_spans=SPANS)
    check("trace_shape_counts", [(3, 1, 0, 1, 1), (3, 0, 1, 1, 0)], trace_spans=SPANS)
    check("status_propagation_violations", [("t", False, 1, 1, 1)], trace_spans=SPANS)


REQUESTS = rows(
    "ts route path duration_ms",
    (at(3.999), "/a", "/a/1", 50),
    (at(8), "", "/metrics", 1),
    (at(4), None, "/a", 51),
    (at(3.5), "/a", "/a/2", 10_001),
    method="GET",
    code=200,
)


def test_scrape_counts_requests_completed_strictly_before_scrape_time(check):
    expected = [
        ("GET", "/a", 200, at(4), 2, 2, 10.051, [1] * 8 + [2]),
        ("GET", "/a", 200, at(8), 1, 3, 10.102, [1] + [2] * 7 + [3]),
    ]
    check("request_scrape_series", expected, http_requests=REQUESTS)


def test_request_with_four_second_lag_is_not_late(check):
    check("late_request_audit", [(4, at(3.5), at(8), 4.5)], http_requests=REQUESTS)


def test_token_in_ten_percent_of_lines_is_frequent(check):
    messages = ["hi ann 1"] * 16 + ["hi bo 2", "hi bo 33", "hi cy 4", "hi di 5"]
    expected = [
        ("hi ann <*>", 3, 16, 1),
        ("hi bo <*>", 3, 2, 1),
        ("hi <*> <*>", 3, 2, 2),
    ]
    check(
        "template_frequent_tokens",
        expected,
        log_lines=rows("log_message", *zip(messages)),
    )


def test_breaker_thresholds_are_strict(check):
    samples = make_steps(
        "circuit_breaker_state error_rate",
        ("CLOSED", "0.2"),
        ("open", "0.4"),
        ("open", "0.41"),
        (" open", None),
    )
    cases = [(0, 0, True), (2, 1, False), (2, 2, True), (-1, -1, False)]
    expected = [
        ("", reported, derived, 1, 1, matches) for reported, derived, matches in cases
    ]
    check("breaker_state_audit", expected, metric_samples=samples)


def test_derived_column_audit_tolerates_rounding_error(check):
    samples = make_steps(
        "cache_hit_rate cache_miss_rate cpu_saturation cpu_utilization",
        ("0.7501", "0.25", "0.5002", "50"),
        ("0.5", "0.25", None, "50"),
    )
    expected = [
        ("e", 0.0, "cpu_saturation", 0.5002, 0.5),
        ("e", 1.0, "cache_hit_rate", 0.5, 0.75),
    ]
    check("derived_column_audit", expected, metric_samples=samples)


def test_tail_ratio_of_five_is_not_a_spike(check):
    samples = make_steps(
        "p50_latency p99_latency gc_pause_p99",
        ("10", "50", "0"),
        ("0", "99", "1"),
        ("10", "60", "2"),
        ("10", "80", "3"),
        ("1", "8", "4"),
    )
    check(
        "tail_latency_episodes",
        [("e", 4, 3, 2.0, 8.0, 3.0, 3.0)],
        metric_samples=samples,
    )
