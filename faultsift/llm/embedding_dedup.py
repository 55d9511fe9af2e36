"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
as do their projections onto the leading principal axes. Vectors are sorted by their cell in a grid
of width epsilon on those axes. The sorted sequence is self-joined recursively: a pair of intervals
is pruned if their bounding boxes are more than epsilon apart, and is split otherwise. Spark joins
run the recursion down to the block level, then each remaining block pair is handled by one task.
For intervals that are provably fully connected, as in a large cluster of near duplicates, edges are
counted without pairwise comparison.

The join is exact. How much it prunes depends on the data: if no principal axis spreads the vectors
over several cells, few intervals can be pruned and the cost grows quadratically.
"""

from collections.abc import Iterator
from functools import cached_property
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    mode,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from faultsift.llm.arrays import list_array
from faultsift.llm.components import (
    EDGE_SCHEMA,
    get_node_id,
    make_node,
    union_components,
    find_connected_components,
)
from faultsift.operators.batches import map_batches, sum_over_batches
from faultsift.operators.ordered import with_row_numbers
from faultsift.operators.skew import find_hot_keys, salted_join
from faultsift.session import materialize

MIN_COSINE = 0.95
GRID_AXES = 12

# A block is shuffled once per pair it belongs to, so block size grows with the table, up to what
# fits in a task.
_FEW_BLOCKS = 32
_MIN_BLOCK_VECTORS = 8192
_MAX_BLOCK_COMPONENTS = 1 << 22

# PCA uses at most this many leading dimensions, which bounds the size of the covariance matrix.
_MAX_AXIS_LENGTH = 1024

# Intervals of up to this many vectors are compared with a single matrix multiplication.
LEAF_VECTORS = 256

# Branching factor for splitting intervals above the block level, chosen to need few joins.
_FANOUT = 16

# Rounding margin for the geometric bounds; borderline pairs are decided by cosine similarity alone.
_TOLERANCE = 1e-6

_MATCH_SCHEMA = EDGE_SCHEMA.append(pa.field("links", pa.int64()))
_BALL_SCHEMA = pa.schema(
    {"block": pa.int64(), "centre": pa.list_(pa.float64()), "reach": pa.float64()}
)


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    grid_axes: int = GRID_AXES,
    block_vectors: int | None = None,
) -> DataFrame:
    """Link all ``embedding`` pairs with a double-precision cosine similarity >= ``min_cosine``.

    Returns one row per input row, with these columns:

    - ``vec_id``: the row's id.
    - ``n_links``: the number of other rows it matches directly.
    - ``component_id``: the minimum id in its connected component.
    - ``kept``: whether ``component_id`` is the row's own id.

    Identical vectors are deduplicated first, and tasks emit counts and spanning forests instead of
    all matching pairs. A task holds two blocks of ``block_vectors`` vectors, by default at most
    32 MB each. Results are joined back on a 128-bit hash of the vector, with hot keys salted.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing.
    Vectors of different dimensions never match each other. Duplicate rows are preserved and count
    as each other's links. A row with a null id can still match, but is never kept and never supplies
    a component id. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1 or grid_axes < 1:
        raise ValueError("The cosine must be from -1 to 1, and the grid needs an axis")
    df = vectors.select(
        "vec_id", _valid_vector_or_null(col("embedding")).alias("vector")
    )
    valid_df = df.where(col("vector").isNotNull())
    dimension_mode = coalesce(mode(array_size("vector"), deterministic=True), lit(1))
    row_count, valid_count, dimension = df.agg(
        count("*"), count("vector"), dimension_mode
    ).first()
    axes = _compute_principal_axes(valid_df, dimension, grid_axes)
    block_vectors = block_vectors or min(
        max(_MIN_BLOCK_VECTORS, valid_count // _FEW_BLOCKS),
        -(-_MAX_BLOCK_COMPONENTS // dimension),
    )
    points = _assign_grid_blocks(
        valid_df, axes, _radius(min_cosine) + _TOLERANCE, block_vectors
    )

    pairs = find_candidate_block_pairs(
        points, axes.shape[1], _radius(min_cosine) + _TOLERANCE
    )
    pairs = _flag_fully_connected_pairs(pairs, points, _radius(min_cosine) - _TOLERANCE)
    members = points.select("block", "node", "copies", "vector")
    pair_groups = members.join(
        _explode_block_pairs(pairs.where("NOT certain")), "block"
    ).groupBy("left", "right")

    def join_blocks(pair: pa.Table) -> pa.Table:
        return _join_blocks(pair, axes, min_cosine)

    matches = pair_groups.applyInArrow(join_blocks, from_arrow_schema(_MATCH_SCHEMA))
    matches = materialize(
        matches.unionByName(
            _link_fully_connected_blocks(pairs.where("certain"), points)
        )
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    points = points.select("node", "copies", "digest").join(degrees, "node", "left")
    points = points.withColumn("links", coalesce("links", lit(0)) + col("copies") - 1)
    components = find_connected_components(
        points.where("links > 0"), matches.where("node != parent")
    )

    component_id = coalesce(get_node_id(col("root")), col("vec_id").cast("long"))
    hashed_df = df.select("vec_id", _hash_vector(col("vector")).alias("digest"))
    hot_keys = find_hot_keys(hashed_df, ["digest"], row_count)
    return salted_join(
        hashed_df, components, ["digest"], "left", hot=hot_keys, spread_by="vec_id"
    ).select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def find_candidate_block_pairs(
    points: DataFrame, axes: int, radius: float
) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) whose bounding boxes are within ``radius``."""
    boxes = materialize(
        _compute_bounding_boxes(points, col("block"), "place", "place", axes)
    )
    block_count, widths = boxes.count(), [1]
    while widths[-1] * _FANOUT < block_count:
        widths.append(widths[-1] * _FANOUT)
    gaps = (
        greatest(
            col("left_low")[axis] - col("right_high")[axis],
            col("right_low")[axis] - col("left_high")[axis],
            lit(0.0),
        )
        for axis in range(axes)
    )
    is_candidate = (col("left") <= col("right")) & (
        sum(gap**2 for gap in gaps) <= radius**2
    )
    pairs = points.sparkSession.range(1).select("id", "id")
    for width in reversed(widths):
        intervals = _compute_bounding_boxes(
            boxes, expr(f"number DIV {width}"), "low", "high", axes
        )
        intervals = intervals.withColumn("whole", expr(f"number DIV {_FANOUT}"))
        pairs = pairs.toDF("left_whole", "right_whole")
        for side in ("left", "right"):
            children = intervals.toDF(
                side, f"{side}_low", f"{side}_high", f"{side}_whole"
            )
            pairs = pairs.join(children, f"{side}_whole")
        pairs = pairs.where(is_candidate).select("left", "right")
    return pairs


def _flag_fully_connected_pairs(
    pairs: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Add a ``certain`` flag for block pairs whose bounding balls prove that all vectors match."""
    partial_balls = map_batches(
        points.select("block", "vector"), _compute_partial_balls, _BALL_SCHEMA
    ).groupBy("block")
    balls = partial_balls.applyInArrow(
        _merge_bounding_balls, from_arrow_schema(_BALL_SCHEMA)
    )
    balls = materialize(balls.where(col("reach") < radius))
    for side in ("left", "right"):
        pairs = pairs.join(
            balls.toDF(side, f"{side}_centre", f"{side}_reach"), side, "left"
        )
    squared_diffs = zip_with("left_centre", "right_centre", lambda x, y: (x - y) ** 2)
    centre_distance = F.sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    is_fully_connected = (
        centre_distance + col("left_reach") + col("right_reach") < radius
    )
    return materialize(
        pairs.select(
            "left", "right", is_fully_connected.eqNullSafe(True).alias("certain")
        )
    )


def _link_fully_connected_blocks(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Build link counts and spanning edges for fully connected pairs without shuffling vectors."""
    block_totals = points.groupBy(col("block").alias("partner")).agg(
        F.sum("copies").alias("links"), F.min("node").alias("parent")
    )
    partners = _explode_block_pairs(pairs).withColumn(
        "partner", expr("left + right - block")
    )
    partners = partners.join(block_totals, "partner")
    partner_totals = partners.groupBy("block").agg(
        F.sum("links").alias("links"),
        F.min("parent").alias("parent"),
        bool_or(col("left") == col("right")).alias("itself"),
    )
    member_edges = points.join(partner_totals, "block").selectExpr(
        "node", "parent", "links - IF(itself, copies, 0) AS links"
    )
    block_roots = block_totals.selectExpr("partner AS block", "parent AS node")
    return member_edges.union(
        partners.join(block_roots, "block").selectExpr("node", "parent", "0L")
    )


def _explode_block_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("block", explode(array_distinct(array("left", "right"))))


def _compute_bounding_ball(unit_vectors: np.ndarray) -> tuple[np.ndarray, float]:
    centre = unit_vectors.mean(axis=0)
    return centre, np.linalg.norm(unit_vectors - centre, axis=1).max()


def _compute_partial_balls(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, unit_vectors in _group_by_dimension(batch["vector"]):
            blocks = batch["block"].to_numpy()[rows]
            balls = [
                (block, *_compute_bounding_ball(unit_vectors[blocks == block]))
                for block in np.unique(blocks)
            ]
            yield pa.record_batch(list(map(list, zip(*balls))), _BALL_SCHEMA)


def _merge_bounding_balls(parts: pa.Table) -> pa.Table:
    """Merge a block's partial bounding balls, or return no rows if their dimensions differ."""
    centres = parts["centre"].to_pylist()
    if len(set(map(len, centres))) > 1:
        return _BALL_SCHEMA.empty_table()
    centre = np.mean(centres, axis=0)
    radius = (
        np.linalg.norm(centres - centre, axis=1) + parts["reach"].to_numpy()
    ).max()
    return pa.table([parts["block"][:1], [centre], [radius]], schema=_BALL_SCHEMA)


def _compute_bounding_boxes(
    df: DataFrame, group_key: Column, low_col: str, high_col: str, axes: int
) -> DataFrame:
    return df.groupBy(group_key.alias("number")).agg(
        array(*(F.min(col(low_col)[axis]) for axis in range(axes))).alias("low"),
        array(*(F.max(col(high_col)[axis]) for axis in range(axes))).alias("high"),
    )


def _radius(min_cosine: float) -> float:
    return sqrt(2 - 2 * min_cosine)


def _hash_vector(vector: Column) -> Column:
    seeded_hash = xxhash64(array_size(vector), vector)
    return struct(xxhash64(vector).alias("high"), seeded_hash.alias("low"))


def _valid_vector_or_null(vector: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return when(has_no_nulls & (max_abs > 0) & (max_abs < float("inf")), vector)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct vector dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        # Scaling by a power of two adds no rounding error and keeps the squares from overflowing.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto ``axes``. Distances never increase, regardless of vector dimension."""
    shared_dims = min(unit_vectors.shape[1], len(axes))
    return unit_vectors[:, :shared_dims] @ axes[:shared_dims]


def _compute_principal_axes(df: DataFrame, length: int, axis_count: int) -> np.ndarray:
    """Return the leading principal axes, as columns, of the unit vectors of dimension ``length``."""
    pca_dims = min(length, _MAX_AXIS_LENGTH)

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        ((_, unit_vectors),) = _group_by_dimension(batch["vector"])
        augmented = np.column_stack(
            (unit_vectors[:, :pca_dims], np.ones(len(unit_vectors)))
        )
        return augmented.T @ augmented

    vectors = df.where(size("vector") == length).select("vector")
    moments = sum_over_batches(vectors, compute_moments, (pca_dims + 1, pca_dims + 1))
    moments /= max(moments[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :axis_count].copy()


def _assign_grid_blocks(
    df: DataFrame, axes: np.ndarray, cell_width: float, block_vectors: int
) -> DataFrame:
    """Deduplicate vectors and assign each to a ``block`` in grid order.

    Also adds each vector's ``digest``, row count (``copies``), projection (``place``) and ``node``.
    """

    @arrow_udf("array<double>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        projections = np.empty((len(vectors), axes.shape[1]))
        for rows, unit_vectors in _group_by_dimension(vectors):
            projections[rows] = _project(unit_vectors, axes)
        return list_array(projections.ravel(), np.full(len(vectors), axes.shape[1]))

    points = (
        df.groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
        .withColumns(
            {"place": project_vectors("vector"), "digest": _hash_vector(col("vector"))}
        )
        .withColumn(
            "cells", transform("place", lambda x: floor(x / cell_width).cast("int"))
        )
    )
    return materialize(
        with_row_numbers(points, [], ["cells", "place", "digest"], "position").select(
            "vector",
            "digest",
            "copies",
            "place",
            make_node(col("vec_id"), col("position")).alias("node"),
            expr(f"(position - 1) DIV {block_vectors}").alias("block"),
        )
    )


class _Interval:
    """A contiguous range of vectors in grid order, with its bounding box and bounding ball."""

    def __init__(
        self, unit_vectors: np.ndarray, projections: np.ndarray, start: int
    ) -> None:
        self.units = unit_vectors
        self._places = projections
        self.rows = np.arange(start, start + len(unit_vectors))
        self.low = projections.min(axis=0)
        self.high = projections.max(axis=0)
        self.centre, self.reach = _compute_bounding_ball(unit_vectors)

    @cached_property
    def halves(self) -> list["_Interval"]:
        """The two child intervals, or an empty list for a leaf."""
        if len(self.rows) <= LEAF_VECTORS:
            return []
        halves = (slice(len(self.rows) // 2), slice(len(self.rows) // 2, None))
        return [
            _Interval(self.units[h], self._places[h], self.rows[h][0]) for h in halves
        ]

    @cached_property
    def rough(self) -> np.ndarray:
        """The vectors as float32, used to filter out most pairs at half the cost."""
        return self.units.astype(np.float32)


class _IntervalJoin:
    """Similarity join that accumulates link counts, weighted by ``copies``, and components."""

    def __init__(self, copies: np.ndarray, min_cosine: float) -> None:
        self._copies = copies
        self._min_cosine = min_cosine
        self._radius = _radius(min_cosine)
        self.links = np.zeros(len(copies), np.int64)
        self.roots = np.arange(len(copies))

    def join(self, left: _Interval, right: _Interval) -> None:
        """Find matches between two disjoint intervals, or self-join an interval passed twice."""
        gaps = np.maximum(np.maximum(left.low - right.high, right.low - left.high), 0)
        if sqrt(gaps @ gaps) > self._radius + _TOLERANCE:
            return
        centre_diff = left.centre - right.centre
        if (
            sqrt(centre_diff @ centre_diff) + left.reach + right.reach
            < self._radius - _TOLERANCE
        ):
            self._link_all(left.rows, right.rows)
        elif left.halves or right.halves:
            for i, left_child in enumerate(left.halves or [left]):
                for right_child in (right.halves or [right])[
                    i if left is right else 0 :
                ]:
                    self.join(left_child, right_child)
        else:
            self._compare(left, right)

    def _link_all(self, left: np.ndarray, right: np.ndarray) -> None:
        self.links[left] += self._copies[right].sum()
        self.links[right] += (
            -self._copies[right] if left is right else self._copies[left].sum()
        )
        rows = np.concatenate((left, right))
        union_components(self.roots, rows, np.full(len(rows), rows[0]))

    def _compare(self, left: _Interval, right: _Interval) -> None:
        approx_cosines = left.rough @ right.rough.T
        if left is right:
            np.fill_diagonal(approx_cosines, -np.inf)
        error_bound = (left.units.shape[1] + 4) * float(np.finfo(np.float32).eps)
        candidates = np.flatnonzero(
            approx_cosines.max(axis=1) >= self._min_cosine - error_bound
        )
        if len(candidates):
            left_rows, right_rows = np.nonzero(
                left.units[candidates] @ right.units.T >= self._min_cosine
            )
            left_rows = left.rows[candidates[left_rows]]
            right_rows = right.rows[right_rows]
            left_rows, right_rows = (
                left_rows[left_rows < right_rows],
                right_rows[left_rows < right_rows],
            )
            np.add.at(self.links, left_rows, self._copies[right_rows])
            np.add.at(self.links, right_rows, self._copies[left_rows])
            union_components(self.roots, left_rows, right_rows)


def _join_blocks(pair: pa.Table, axes: np.ndarray, min_cosine: float) -> pa.Table:
    """Return the link count and local component root of each matched vector in a block pair."""
    positions = pair["node"].combine_chunks().field("key").to_numpy()
    (batch,) = pair.take(np.argsort(positions)).combine_chunks().to_batches()
    blocks = batch["block"].to_numpy()
    copies = batch["copies"].to_numpy()
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for rows, unit_vectors in _group_by_dimension(batch["vector"]):
        projections = _project(unit_vectors, axes)
        joiner = _IntervalJoin(copies[rows], min_cosine)
        split = np.searchsorted(blocks[rows], blocks[-1])
        if blocks[0] == blocks[-1]:
            interval = _Interval(unit_vectors, projections, 0)
            joiner.join(interval, interval)
        elif 0 < split < len(rows):
            left = _Interval(unit_vectors[:split], projections[:split], 0)
            joiner.join(
                left, _Interval(unit_vectors[split:], projections[split:], split)
            )
        link_counts[rows], roots[rows] = joiner.links, rows[joiner.roots]
    matches = pa.table(
        {
            "node": batch["node"],
            "parent": batch["node"].take(roots),
            "links": link_counts,
        }
    )
    return matches.filter(link_counts > 0).cast(_MATCH_SCHEMA)
