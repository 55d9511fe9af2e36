"""Verify that every query with an exact result matches its DuckDB reference SQL."""

import pytest

from faultsift.catalog import QUERIES
from faultsift.duckdb_sql import has_sql
from tests.helpers import assert_same_rows, collect_rows, run_reference_sql

EXACT_QUERIES = [name for name in QUERIES if has_sql(name)]
EXACT_BATCH_QUERIES = [name for name in EXACT_QUERIES if not name.startswith("stream_")]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_sql_on_sample_telemetry(spark, data_root, name):
    data_dir = data_root / "sf0.001"
    assert_same_rows(
        collect_rows(QUERIES[name](spark, data_dir)), run_reference_sql(data_dir, name)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", EXACT_BATCH_QUERIES)
def test_matches_reference_sql_on_edge_cases_with_hot_keys(spark, odd_data, name):
    expected = run_reference_sql(odd_data, name)
    assert expected
    assert_same_rows(collect_rows(QUERIES[name](spark, odd_data)), expected)
