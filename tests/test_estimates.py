"""Test that approximate quantiles stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from faultsift.catalog import QUERIES
from tests.helpers import collect_rows, run_reference_sql


@pytest.fixture(params=["odd rows", "sample telemetry"])
def data(request, odd_data, data_root):
    return odd_data if request.param == "odd rows" else data_root / "sf0.01"


def pair_with_groups(result, source_rows, group_keys):
    groups = defaultdict(list)
    for row in source_rows:
        groups[tuple(row[key] or "" for key in group_keys)].append(row)
    assert len(result) == len(groups)
    return [(row, groups[tuple(row[key] for key in group_keys)]) for row in result]


def assert_near_rank(estimate, values, quantile):
    values = sorted(values)
    assert values[0] <= estimate <= values[-1]
    assert bisect_left(values, estimate) <= (quantile + 0.001) * len(values) + 1
    assert bisect_right(values, estimate) >= (quantile - 0.001) * len(values) - 1


def test_metric_quartiles_are_within_rank_tolerance(spark, data):
    result = collect_rows(QUERIES["mode_metric_quartiles_approx"](spark, data))
    readings = [
        row
        for row in run_reference_sql(data, "step_readings")
        if row["value"] is not None
    ]
    for row, group in pair_with_groups(result, readings, ["failure_mode", "measure"]):
        assert row["value_count"] == len(group)
        for percent in (25, 50, 75):
            assert_near_rank(
                row[f"p{percent}"], (item["value"] for item in group), percent / 100
            )


def test_span_quantiles_are_within_rank_tolerance(spark, data):
    result = collect_rows(QUERIES["span_latency_quantiles_approx"](spark, data))
    spans = [
        span
        for span in run_reference_sql(data, "unique_spans")
        if span["ms"] is not None
    ]
    group_keys = ["service", "service_version", "span_name"]
    for row, group in pair_with_groups(result, spans, group_keys):
        assert row["span_count"] == len(group)
        assert row["error_spans"] == sum(span["failed"] for span in group)
        for percent in (50, 95, 99):
            assert_near_rank(
                row[f"p{percent}_ms"], (span["ms"] for span in group), percent / 100
            )


def test_request_quantiles_fall_in_correct_histogram_bucket(spark, data):
    bounds = [-math.inf, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10, math.inf]
    result = collect_rows(QUERIES["request_quantiles_approx"](spark, data))
    requests = run_reference_sql(data, "observed_requests")
    for row, group in pair_with_groups(result, requests, ["method", "route"]):
        assert row["request_count"] == len(group)
        assert row["server_errors"] == sum(request["code"] >= 500 for request in group)
        durations = sorted(request["seconds"] for request in group)
        assert (
            durations[0]
            <= row["p50_s"]
            <= row["p95_s"]
            <= row["p99_s"]
            <= durations[-1]
        )
        for percent in (50, 95, 99):
            bucket = bisect_left(
                bounds, durations[-(-percent * len(durations) // 100) - 1]
            )
            assert bounds[bucket - 1] <= row[f"p{percent}_s"] <= bounds[bucket]
