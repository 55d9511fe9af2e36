from collections import Counter
from math import acos, cos, inf, nan, sin

import numpy as np
import pyarrow.parquet as pq
import pytest

from faultsift.llm.embedding_dedup import (
    find_embedding_duplicates,
    find_candidate_block_pairs,
)
from faultsift.llm.queries import embedding_groups
from tests.llm.cases import (
    groups_of,
    largest_task_share,
    table,
    row_counts,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def reference_dedup(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    groups = groups_of(len(ids), lambda row: np.flatnonzero(adjacency[row]).tolist())
    group_ids = [min(ids[member] for member in group) for group in groups]
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return Counter(
        (vec_id, degree, group_id, vec_id == group_id)
        for vec_id, degree, group_id in zip(ids, degrees, group_ids)
    )


@pytest.mark.parametrize("block_vectors", [130, 1200])
def test_matches_all_pairs_comparison(spark, block_vectors):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(1500, 12)) * 0.8 ** np.arange(12)
    near_duplicates = base_vectors[0] + rng.normal(size=(800, 12)) / 1000
    vectors = rng.permutation(
        np.vstack(
            (base_vectors, near_duplicates, base_vectors[:40], 3 * base_vectors[:20])
        )
    )
    ids = rng.permutation(len(vectors)).tolist()
    df = table(spark, SCHEMA, zip(ids, vectors.tolist()))
    assert row_counts(
        find_embedding_duplicates(df, block_vectors=block_vectors)
    ) == reference_dedup(ids, vectors)


def test_edge_case_vectors_and_double_precision_threshold(spark):
    inside_angle = acos(0.95 + 1e-12)
    outside_angle = -acos(0.95 - 1e-12)
    cases = [
        (1, [1.0, 0.0], 1, 1, True),
        (2, [cos(inside_angle), sin(inside_angle)], 1, 1, False),
        (3, [cos(outside_angle), sin(outside_angle)], 0, 3, True),
        (4, [1.0, 0.0, 0.0], 0, 4, True),
        (5, [0.0, -1e300], 1, 5, True),
        (6, [-0.0, -1e-300], 1, 5, False),
        *[(7, [-1.0, 1.0], 2, 7, True)] * 2,
        (None, [-2.0, 2.0], 2, 7, False),
        (None, [-1.0, -0.5], 0, None, False),
        (2, [0.0, 1.0], 0, 2, True),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [-inf, 0.0]] * 2
    cases += [
        (vec_id, vector, 0, vec_id, True)
        for vec_id, vector in enumerate(invalid_vectors, 20)
    ]
    df = with_conflicting_columns(table(spark, SCHEMA, [case[:2] for case in cases]))
    assert row_counts(find_embedding_duplicates(df)) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_prunes_distant_block_pairs(spark):
    collinear_points = [(i // 2, [i / 2]) for i in range(600)]
    points_df = table(spark, "block long, place array<double>", collinear_points)
    expected_pairs = {(i, j): 1 for i in range(300) for j in (i, i + 1) if j < 300}
    assert (
        row_counts(find_candidate_block_pairs(points_df, axes=1, radius=0.6))
        == expected_pairs
    )


def test_large_near_duplicate_group_skips_block_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("Blocks of near copies were compared")

    monkeypatch.setattr("faultsift.llm.embedding_dedup._join_blocks", fail_if_called)
    vectors = 1 + np.random.default_rng(0).normal(size=(3000, 16)) / 100
    df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    result_df = find_embedding_duplicates(df, block_vectors=200)
    assert row_counts(result_df) == {
        (vec_id, 2999, 0, vec_id == 0): 1 for vec_id in range(3000)
    }


def test_compares_high_dimensional_vectors_without_truncation(spark, monkeypatch):
    monkeypatch.setattr("faultsift.llm.embedding_dedup._MAX_AXIS_LENGTH", 20)
    vectors = np.ones((3, 20_000))
    vectors[1, -100:] = vectors[2, 100:] = -1
    result_df = find_embedding_duplicates(
        table(spark, SCHEMA, enumerate(vectors.tolist()))
    )
    assert set(row_counts(result_df)) == {
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_and_null_vectors_do_not_skew_partitions(spark):
    vectors = [[1.0, 0.0]] * 300 + [[1.0, -0.0]] * 299 + [[1.0, 0.01]] + [None] * 600
    result_df = find_embedding_duplicates(table(spark, SCHEMA, enumerate(vectors)))
    duplicate_rows = [(vec_id, 599, 0, vec_id == 0) for vec_id in range(600)]
    null_rows = [(vec_id, 0, vec_id, True) for vec_id in range(600, 1200)]
    assert row_counts(result_df) == Counter(duplicate_rows + null_rows)
    assert largest_task_share(result_df) < 0.4


def test_handles_empty_input(spark):
    assert row_counts(find_embedding_duplicates(table(spark, SCHEMA, []))) == {}


def test_matches_reference_on_sample_data(spark, corpus):
    embeddings = pq.read_table(f"{corpus}/embeddings.parquet").to_pydict()
    expected = reference_dedup(embeddings["vec_id"], np.array(embeddings["embedding"]))
    assert row_counts(embedding_groups(spark, corpus)) == expected
