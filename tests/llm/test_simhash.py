from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from faultsift.llm import hamming_join
from faultsift.llm.components import make_node
from faultsift.llm.hamming_join import (
    allocate_thresholds,
    partition_correlated_bits,
    find_hamming_edges,
    part_count,
)
from faultsift.llm.queries import simhash_groups
from faultsift.llm.simhash import drop_near_duplicates, simhash_components
from tests.llm.cases import (
    EDGE_CASE_DOCS,
    make_docs_df,
    fingerprint,
    groups_of,
    largest_task_share,
    min_non_null_id,
    generate_text,
    count_retained_docs,
    table,
    row_counts,
)

NEAR_DUPLICATES = [(100 + i, f"{generate_text(9, 1000)} end{i}") for i in range(40)]


def find_near_duplicate_groups(fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    return groups_of(
        len(values),
        lambda i: np.flatnonzero(np.bitwise_count(values ^ values[i]) <= max_distance),
    )


def reference_dedup(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    group_ids = [
        min_non_null_id(rows[i][0] for i in group)
        for group in find_near_duplicate_groups(fingerprints)
    ]
    return [
        (doc_id, fp, group_id)
        for (doc_id, _), fp, group_id in zip(rows, fingerprints, group_ids)
    ]


def test_sample_corpus_groups_match_brute_force(spark, corpus, documents):
    expected = reference_dedup([(row["doc_id"], row["text"]) for row in documents])
    assert row_counts(simhash_groups(spark, corpus)) == Counter(
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected
    )


@pytest.mark.parametrize(("distance", "parts"), [(3, 4), (3, 2), (5, 3), (1, 1)])
def test_hamming_join_preserves_components_under_skew(
    spark, monkeypatch, distance, parts
):
    monkeypatch.setattr(hamming_join, "part_count", lambda *_: parts)
    rng = np.random.default_rng(distance)
    # Most bits are nearly constant, so buckets are large and the optimal thresholds are unequal.
    bits = rng.random((2500, 64)) < rng.permutation(
        [0.5] * 16 + [0.02] * 24 + [0.99] * 24
    )
    fingerprints = np.unique(np.packbits(bits).view(np.int64))
    fingerprints_df = table(
        spark, "id long, key long", enumerate(fingerprints.tolist())
    )
    nodes_df = fingerprints_df.select(make_node(col("id"), col("key")).alias("node"))
    edges_df = find_hamming_edges(nodes_df, distance, slice_entries=400)

    adjacency = [set() for _ in fingerprints]
    for src, dst in row_counts(edges_df.selectExpr("node.id", "parent.id AS other")):
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    expected = find_near_duplicate_groups(fingerprints.view(np.uint64), distance)
    assert list(map(min, groups_of(len(fingerprints), adjacency.__getitem__))) == list(
        map(min, expected)
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    candidates = [
        candidate
        for candidate in product(range(-1, 4), repeat=3)
        if sum(candidate) == 3 - 3 + 1
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        optimal = min(
            candidates,
            key=lambda candidate: costs[range(3), np.add(candidate, 1), row].sum(),
        )
        assert tuple(thresholds) == optimal


def test_correlated_bits_are_partitioned_together():
    source_bits = np.random.default_rng(0).integers(0, 2, (500, 4))
    bits = np.column_stack((np.tile(source_bits, 16), np.ones(500)))
    parts = partition_correlated_bits(bits.T @ bits, 4)
    assert sorted(sorted(part) for part in parts) == [
        list(range(i, 64, 4)) for i in range(4)
    ]


def test_part_count_decreases_with_corpus_size():
    assert [part_count(size, 3) for size in (10**5, 10**8, 10**11)] == [4, 3, 2]


def test_edge_cases_and_near_duplicates_match_reference(spark):
    assert len({fingerprint(text) for _, text in NEAR_DUPLICATES}) > 1
    actual = row_counts(
        simhash_components(make_docs_df(spark, EDGE_CASE_DOCS + NEAR_DUPLICATES))
    )
    unsigned = Counter(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual.elements()
    )
    assert unsigned == Counter(reference_dedup(EDGE_CASE_DOCS + NEAR_DUPLICATES))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_deduplication_retains_one_row_per_group(spark):
    retained_counts = count_retained_docs(
        drop_near_duplicates(make_docs_df(spark, EDGE_CASE_DOCS + NEAR_DUPLICATES))
    )
    representatives = [EDGE_CASE_DOCS[i] for i in (0, 2, 4, 8, 11, 12, 13, 14, 15)]
    assert retained_counts == Counter([*representatives, NEAR_DUPLICATES[0]])


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_duplicate_group_is_distributed_across_tasks(spark):
    rows = [(doc_id, generate_text(max(doc_id, 899), 12)) for doc_id in range(1000)]
    components_df = simhash_components(make_docs_df(spark, rows)).drop("fingerprint")
    assert row_counts(components_df) == {
        (doc_id, doc_id * (doc_id > 899)): 1 for doc_id in range(1000)
    }
    assert largest_task_share(components_df) < 0.4


def test_empty_input_returns_no_components(spark):
    assert row_counts(simhash_components(make_docs_df(spark, []))) == {}
