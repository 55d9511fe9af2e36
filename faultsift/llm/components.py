"""Connected components over duplicate edges, scaling to graphs and components of any size.

A node represents all exact duplicates of one value. It is a struct of their minimum row ``id`` and
a ``key`` that identifies the value, so the minimum node of a component holds its minimum id.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    greatest,
    least,
    lit,
    nullif,
    struct,
)

from faultsift.operators.batches import map_batches
from faultsift.operators.skew import find_hot_keys, salted_join
from faultsift.session import materialize, resolve_output_folder

NODE_TYPE = pa.struct({"id": pa.int64(), "key": pa.int64()})
EDGE_SCHEMA = pa.schema({"node": NODE_TYPE, "parent": NODE_TYPE})

_NULL_ID_SENTINEL = 2**63 - 1
_FOREST_SCHEMA = EDGE_SCHEMA.append(pa.field("owned", pa.bool_()))

# A checkpoint inherits its plan's size estimate, which each self-join squares. Periodically
# writing to Parquet resets the estimate.
_PASSES_PER_TABLE = 8

# Approximate number of edges a task contracts at a time, regardless of partition size.
_LINKS_AT_ONCE = 1 << 19


def make_node(min_id: Column, key: Column) -> Column:
    """Build the node struct for a value. Nodes with a null id sort last."""
    row_id = coalesce(min_id.cast("long"), lit(_NULL_ID_SENTINEL))
    return struct(row_id.alias("id"), key.cast("long").alias("key"))


def get_node_id(node: Column) -> Column:
    """Return the node's minimum row id, or null if none of its rows has an id."""
    return nullif(node["id"], lit(_NULL_ID_SENTINEL))


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each ``left``/``right`` pair, updating ``roots`` in place.

    ``roots`` is a union-find array that maps each index to the minimum index in its component.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``root`` column: the minimum node reachable from each ``node`` through ``links``.

    Each iteration contracts the edges within every task and then points each edge at its
    grandparent (pointer jumping), so the edge count never grows and long chains halve. Edges are
    partitioned by their larger endpoint, and the parent lookup is salted to spread very large
    components across tasks.
    """
    edge_cols = ("node", "parent")
    links = links.select(
        greatest(*edge_cols).alias("node"), least(*edge_cols).alias("parent")
    )
    for iteration in count(1):
        adjacency = links.groupBy("node").agg(collect_set("parent").alias("parents"))
        forest = map_batches(
            adjacency, partial(_contract_edges, _LINKS_AT_ONCE), _FOREST_SCHEMA
        )
        forest = (
            materialize(forest)
            if iteration % _PASSES_PER_TABLE
            else _materialize_to_parquet(forest)
        )
        if iteration == 1:
            max_edges = forest.count()
        hot_keys = find_hot_keys(forest, ["parent"], max_edges)
        grandparents = forest.filter("owned").select(*edge_cols).toDF("parent", "above")
        links = materialize(
            salted_join(
                forest, grandparents, ["parent"], "left", hot=hot_keys, spread_by="node"
            ).select(
                "node",
                coalesce("above", "parent").alias("parent"),
                (col("owned") & col("above").isNull()).alias("settled"),
            )
        )
        if links.filter(~col("settled")).isEmpty():
            break
    nodes_with_roots = nodes.join(
        links.select("node", col("parent").alias("root")), "node", "left"
    )
    return nodes_with_roots.withColumn("root", coalesce("root", "node"))


def _contract_edges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract chunks of about ``limit`` edges into star graphs.

    A node's ``parents`` are never split across chunks.
    """
    chunk, edge_count = [], 0
    for batch in batches:
        parents = batch["parents"]
        nodes = batch["node"].take(parents.value_parent_indices())
        chunk.append(pa.record_batch({"node": nodes, "parent": parents.flatten()}))
        edge_count += len(nodes)
        if edge_count >= limit:
            yield _build_star_edges(chunk)
            chunk, edge_count = [], 0
    if chunk:
        yield _build_star_edges(chunk)


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Build an edge from each non-root node to the minimum node of its local component.

    ``owned`` flags the nodes whose outgoing edges are in these batches.
    """
    endpoints = pa.concat_arrays(
        [batch[name].cast(NODE_TYPE) for name in EDGE_SCHEMA.names for batch in batches]
    )
    id_key_pairs = np.column_stack([field.to_numpy() for field in endpoints.flatten()])
    _, first_indices, node_indices = np.unique(
        id_key_pairs, axis=0, return_index=True, return_inverse=True
    )
    children, parents = node_indices.reshape(2, -1)
    roots = np.arange(len(first_indices))
    union_components(roots, children, parents)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {
            "node": endpoints.take(first_indices[non_roots]),
            "parent": endpoints.take(first_indices[roots[non_roots]]),
            "owned": np.isin(non_roots, children),
        }
    )


def _materialize_to_parquet(rows: DataFrame) -> DataFrame:
    path = resolve_output_folder(rows.sparkSession, None, "links")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
