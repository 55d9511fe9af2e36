"""Test that the train/test split is exact, stratified, random and independent of partitioning."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultsift.operators.split import allocate_test_quotas, stratified_split
from faultsift.plans.logs import episode_split
from faultsift.plans.reports import report_split
from faultsift.schemas import LONG, TEXT, schema_of
from faultsift.session import create_local_dataframe
from faultsift.settings import Settings
from tests.helpers import assert_stratified, collect_rows, run_reference_sql


def collect_quotas(spark, label_counts, test_share=0.2):
    counts_df = create_local_dataframe(
        spark, label_counts.items(), schema_of(failure_mode=TEXT, count=LONG)
    )
    return dict(allocate_test_quotas(counts_df, test_share).collect())


@given(
    st.dictionaries(
        st.text("abé", max_size=2), st.integers(1, 50) | st.integers(1, 10**12)
    ),
    st.sampled_from([Fraction(1, 5), Fraction(1, 3), Fraction(0), Fraction(1)]),
)
@settings(max_examples=30, deadline=None)
def test_quotas_are_proportional_and_sum_to_test_size(spark, sizes, share):
    quotas = collect_quotas(spark, sizes, float(share))
    total = sum(sizes.values())
    test_size = math.ceil(total * share)
    assert sum(quotas.values()) == test_size
    for label, size in sizes.items():
        assert (
            size * test_size // total <= quotas[label] <= -(-size * test_size // total)
        )


def test_remainder_allocation_puts_small_classes_in_both_splits(spark):
    quotas = collect_quotas(spark, {"large": 12, "pair": 2, "single": 1})
    assert quotas == {"large": 2, "pair": 1, "single": 0}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_stratified_split_with_balanced_classes(spark):
    episodes_df = spark.range(1001).selectExpr(
        "format_string('ep_%05d', id) AS episode_id",
        "string(id DIV 77) AS failure_mode",
    )

    def collect_test_set(df, **overrides):
        test_df = stratified_split(df, Settings(**overrides)).filter("split = 'test'")
        return {row.episode_id: row.failure_mode for row in test_df.collect()}

    test_set = collect_test_set(episodes_df)
    assert Counter(Counter(test_set.values()).values()) == {15: 7, 16: 6}
    indices_within_label = [int(episode_id[3:]) % 77 for episode_id in test_set]
    assert math.isclose(sum(indices_within_label) / 201, 38, abs_tol=6)
    assert collect_test_set(episodes_df.repartition(5)) == test_set
    assert collect_test_set(episodes_df, seed=7) != test_set
    assert len(collect_test_set(episodes_df, test_share=0.3)) == 301


@pytest.mark.usefixtures("as_on_a_cluster")
def test_stratified_split_with_high_cardinality_labels(spark):
    episodes_df = spark.range(27_000).selectExpr(
        "string(id) AS episode_id",
        "string(IF(id < 15000, id, -(id DIV 3))) AS failure_mode",
    )
    rows = collect_rows(stratified_split(episodes_df))
    assert_stratified(rows)
    test_labels = {row["failure_mode"] for row in rows if row["split"] == "test"}
    assert test_labels >= {str(-group_id) for group_id in range(5_000, 9_000)}


def test_report_lists_every_label_missing_from_a_split(spark, monkeypatch, caplog):
    episodes_df = spark.range(5_020).selectExpr(
        "IF(id < 20, concat('rare', id), string(id DIV 5)) AS failure_mode",
        "IF(id % 5 = 0, 'test', 'train') AS split",
    )
    rare_labels = sorted(f"rare{i}" for i in range(20))
    report = report_split(episodes_df)
    assert report["labels_not_in_both_splits"] == rare_labels
    assert len(report["labels"]["test"]) == report["label_count"] == 1_020

    caplog.clear()
    monkeypatch.setattr("faultsift.plans.reports.NAMED_LABELS", 7)
    assert report_split(episodes_df)["rows"] == {"train": 4_016, "test": 1_004}
    warnings = " ".join(
        r.getMessage() for r in caplog.records if r.levelname == "WARNING"
    )
    assert sorted(re.findall(r"rare\d+", warnings)) == rare_labels


def test_episode_split_on_edge_case_logs(spark, odd_data, caplog):
    episodes = collect_rows(episode_split(spark, odd_data))
    assert_stratified(episodes)
    lines = sorted(
        run_reference_sql(odd_data, "log_rows"), key=lambda line: -line["ingest_seq"]
    )
    labels = {line["episode_id"]: line["failure_mode"] for line in lines}
    line_counts = Counter(line["episode_id"] for line in lines)
    assert {
        row["episode_id"]: (row["failure_mode"], row["line_count"]) for row in episodes
    } == {
        episode_id: (label, line_counts[episode_id])
        for episode_id, label in labels.items()
    }
    label_splits = {(row["failure_mode"], row["split"]) for row in episodes}
    assert ("not in both splits" in caplog.text) == (
        len(label_splits) < 2 * len(set(labels.values()))
    )
