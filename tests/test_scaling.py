"""Test that query plans avoid unnecessary reads and distribute hot keys across tasks."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from faultsift.catalog import QUERIES
from faultsift.operators.dedupe import keep_first_unseen
from faultsift.operators.ordered import with_row_numbers
from faultsift.operators.skew import (
    find_hot_keys,
    salted_join,
    prefilter_by_bloom_filter,
)
from faultsift.session import materialize
from faultsift.sources.landing import PARSERS
from faultsift.sources.tables import read_landed_lines, read_table
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_reference_sql,
)


def operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def one_hot_key(spark):
    return spark.range(9_000).selectExpr("id", "IF(id < 8000, 0, id) AS key")


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, one_hot_key, how):
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS key", "id + 1 AS value")
    hot_keys = find_hot_keys(one_hot_key, ["key"])
    assert len(hot_keys) == 1
    salted_df = salted_join(
        one_hot_key, lookup_df, ["key"], how, hot=hot_keys, spread_by="id"
    )
    assert sorted(salted_df.collect()) == sorted(
        one_hot_key.join(lookup_df, "key", how).collect()
    )
    assert largest_task_share(salted_df) < 0.3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_row_numbering_distributes_hot_key_across_partitions(one_hot_key):
    numbered_df = with_row_numbers(one_hot_key, ["key"], ["id"], "place")
    assert numbered_df.filter("place != IF(key = 0, id + 1, 1)").isEmpty()
    assert largest_task_share(numbered_df) < 0.45


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("limit", [1_000, 1_001])
def test_prefilters_stored_keys_only_within_broadcast_limit(
    spark, one_hot_key, monkeypatch, limit
):
    monkeypatch.setattr("faultsift.operators.skew.MAX_BROADCAST_HASHES", limit)
    unseen_df = keep_first_unseen(
        one_hot_key, spark.range(1, 8_998).toDF("key"), ["key"], "id"
    )
    assert ("Broadcast" in get_physical_plan(unseen_df)) == (limit == 1_001)
    assert sorted(unseen_df.collect()) == [(0, 0), (8_998, 8_998), (8_999, 8_999)]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("template_match", 0),
        ("log_message_fields", 0),
        ("logs_clean", 1),
        ("metrics_clip_and_round", 1),
        ("trace_dead_time", 1),
        ("request_quantiles_approx", 1),
        ("episode_metric_features", 2),
        ("episode_log_features", 2),
        ("status_propagation_violations", 2),
    ],
)
def test_every_shuffle_follows_a_partial_aggregate(spark, odd_data, name, shuffles):
    nodes = operators(QUERIES[name](spark, odd_data))
    shuffle_inputs = [
        previous for previous, node in zip(nodes, nodes[1:]) if node == "Exchange"
    ]
    assert len(shuffle_inputs) == shuffles
    assert all(node.endswith("Aggregate") for node in shuffle_inputs)
    assert not [
        node for node in nodes if re.search("Python|Cartesian|NestedLoop|Window", node)
    ]


def test_scan_prunes_unused_columns(spark, odd_data):
    plan = get_physical_plan(QUERIES["db_queue_residuals"](spark, odd_data))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        *("ingest_seq", "episode_id", "failure_mode", "elapsed_s"),
        *("cache_miss_rate", "db_p99", "rps"),
    ]


@pytest.mark.parametrize("feed", PARSERS)
def test_feed_filter_is_pushed_down(spark, odd_data, feed):
    assert f"EqualTo(feed,{feed})" in get_physical_plan(
        PARSERS[feed](read_landed_lines(spark, odd_data))
    )


def test_reject_reasons_use_single_scan_for_all_feeds(spark, odd_data):
    assert (
        operators(QUERIES["landing_reject_reasons"](spark, odd_data)).count("Scan") == 1
    )


@pytest.mark.parametrize(("words", "most"), [(1 << 20, 1_010), (256, 1_500)])
def test_bloom_filter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr("faultsift.operators.skew.SIEVE_WORDS", words)
    candidates = [
        key
        for (key,) in prefilter_by_bloom_filter(
            spark.range(20_000), spark.range(0, 20_000, 20)
        ).collect()
    ]
    assert set(range(0, 20_000, 20)) <= set(candidates) and len(candidates) <= most


@pytest.mark.usefixtures("as_on_a_cluster")
def test_measures_are_bloom_filtered_before_join_to_first_occurrence(spark, odd_data):
    with patch(
        "faultsift.operators.metrics.materialize", wraps=materialize
    ) as materialize_spy:
        dropped_df = QUERIES["metrics_dropped_rows"](spark, odd_data)
    nodes = operators(materialize_spy.call_args.args[0])
    assert (
        nodes.index("BroadcastHashJoin")
        < nodes.index("Sort")
        < nodes.index("SortMergeJoin")
    )
    assert_same_rows(
        collect_rows(dropped_df), run_reference_sql(odd_data, "metrics_dropped_rows")
    )
