import random

import pytest
from pyspark.sql.functions import col

from faultsift.llm import components
from faultsift.llm.components import make_node, find_connected_components
from tests.llm.cases import groups_of, table, row_counts


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_chain_star_and_random_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "_PASSES_PER_TABLE", 3)
    rng = random.Random(2)
    shuffled = rng.sample(range(100, 200), 100)
    edges = [
        *((i, i + 1) for i in range(99)),
        *zip(shuffled, shuffled[1:]),
        *((599, i) for i in range(200, 600)),
        *((rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(170)),
    ]
    endpoints = [
        make_node(col(name), -col(name)).alias(name) for name in ("node", "parent")
    ]
    nodes_df = spark.range(900).toDF("node").select(endpoints[0])
    components_df = find_connected_components(
        nodes_df, table(spark, "node long, parent long", edges).select(*endpoints)
    )

    expected_components = groups_of(
        900, lambda i: [a + b - i for a, b in edges if i in (a, b)]
    )
    assert row_counts(components_df.selectExpr("node.id", "root.id AS root")) == {
        (node_id, min(component)): 1
        for node_id, component in enumerate(expected_components)
    }


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("tiny_batches")
def test_contracts_partition_in_multiple_chunks(spark, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 4)
    edges = [*((i, i + 1) for i in range(9)), *((29, i) for i in range(10, 29))]
    endpoints = [
        make_node(col(name), col(name)).alias(name) for name in ("node", "parent")
    ]
    nodes_df = spark.range(31).toDF("node").select(endpoints[0])
    components_df = find_connected_components(
        nodes_df, table(spark, "node long, parent long", edges).select(*endpoints)
    )
    expected_roots = [0] * 10 + [10] * 20 + [30]
    assert set(
        row_counts(components_df.selectExpr("node.id", "root.id AS root")).items()
    ) == {(pair, 1) for pair in enumerate(expected_roots)}
