"""Hamming distance self-join of 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into m parts and give each part a threshold of -1 or more. If the thresholds sum
to ``distance - m + 1``, two fingerprints within ``distance`` are within the threshold in at least
one part (Qin et al., ICDE 2018). For each fingerprint, the join picks the thresholds with the
lowest estimated cost, probes every part value within them, and verifies the candidates. The
statistics only affect performance: any split and any valid thresholds find every matching pair.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from faultsift.llm.arrays import concat_ranges, iter_chunk_slices
from faultsift.llm.components import EDGE_SCHEMA, NODE_TYPE, union_components
from faultsift.operators.batches import map_batches, sum_over_batches
from faultsift.session import materialize

BITS = 64

# Larger buckets are split into slices of about this many entries, which are compared pairwise.
SLICE_ENTRIES = 1024

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50

# Exact histograms are built over chunks of this many bits. Chunks are assumed to be independent.
_CHUNK_BITS = 16

_BATCH_ROWS = 1 << 19
_ENTRY_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "node": NODE_TYPE,
        "indexed": pa.bool_(),
        "probing": pa.bool_(),
    }
)


def find_hamming_edges(
    nodes: DataFrame, distance: int, slice_entries: int = SLICE_ENTRIES
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``distance`` bits.

    The key of each ``node`` must be a distinct fingerprint. ``nodes`` is scanned several times.
    Tasks emit spanning forests of the verified pairs rather than the pairs themselves.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")
    nodes = nodes.select("node")
    cooccurrences = sum_over_batches(
        nodes, _count_bit_cooccurrences, (BITS + 1, BITS + 1)
    )
    parts = partition_correlated_bits(
        cooccurrences, part_count(int(cooccurrences[BITS, BITS]), distance)
    )
    estimator = nodes.sparkSession.sparkContext.broadcast(
        _Estimator.fit(nodes, parts, distance)
    )
    entries = map_batches(nodes, partial(_entries, estimator), _ENTRY_SCHEMA)

    sizes = entries.groupBy("bucket").agg(
        ceil(F.count("*") / slice_entries).alias("slices")
    )
    entries = entries.join(materialize(sizes.filter("slices > 1")), "bucket", "left")
    num_slices = coalesce("slices", lit(1))
    salt = pmod(xxhash64("node"), num_slices)
    other_salt = col("other")
    tiles = entries.withColumn(
        "other", explode(sequence(lit(0), num_slices - 1))
    ).select(
        xxhash64("bucket", least(salt, other_salt), greatest(salt, other_salt)).alias(
            "tile"
        ),
        *_ENTRY_SCHEMA.names[1:],
    )
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(tiles, partial(_verify_candidates, distance), EDGE_SCHEMA)


def part_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    A larger corpus needs wider parts to keep buckets small.
    """

    def estimate_cost(num_parts: int) -> float:
        width = BITS // num_parts
        probes = sum(
            _hamming_ball_size(width, (distance - i) // num_parts)
            for i in range(num_parts)
        )
        return probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def partition_correlated_bits(
    cooccurrences: np.ndarray, count: int
) -> list[np.ndarray]:
    """Split the bit positions into ``count`` parts by greedily adding the most correlated bit.

    This concentrates skew in a few parts, which threshold allocation can then avoid.
    ``cooccurrences`` counts how often two bits are both set; its last row and column represent a
    constant 1 bit.
    """
    joint_probs = cooccurrences / max(cooccurrences[BITS, BITS], 1)
    means = joint_probs[BITS, :BITS]
    # Uncentred correlation of bits mapped to -1 and 1, so near-constant bits count as correlated.
    affinity = np.abs(
        4 * joint_probs[:BITS, :BITS] - 2 * means - 2 * means[:, None] + 1
    )
    unused, parts = list(range(BITS)), []
    for width in map(len, np.array_split(np.arange(BITS), count)):
        part: list[int] = []
        for _ in range(width):
            part.append(
                unused.pop(
                    affinity[np.ix_(unused, part or unused)].sum(axis=1).argmax()
                )
            )
        parts.append(np.array(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost valid thresholds per part and fingerprint by dynamic programming.

    ``costs[part, t + 1, fingerprint]`` is the cost of threshold t, from -1 to the distance. A part
    with threshold t uses t + 1 units, and exactly ``distance + 1`` units must be allocated.
    """
    num_parts, num_options, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = [
            cost[: units + 1] + min_costs[units::-1] for units in range(num_options)
        ]
        choices.append(np.array([total.argmin(axis=0) for total in totals]))
        min_costs = np.array([total.min(axis=0) for total in totals])
    units = np.empty((num_parts, num_fingerprints), np.int64)
    units[0] = num_options - 1
    for part in range(num_parts - 1, 0, -1):
        units[part] = choices[part - 1][units[0], np.arange(num_fingerprints)]
        units[0] -= units[part]
    return units - 1


@dataclass(frozen=True)
class _Estimator:
    """Estimates candidate counts from histograms whose size is independent of the corpus."""

    parts: Sequence[np.ndarray]
    fingerprints: float
    # Indexed by [chunk, distance, value]: the fraction of fingerprints whose chunk is at exactly
    # that Hamming distance from the value.
    shells: np.ndarray

    @classmethod
    def fit(
        cls, nodes: DataFrame, parts: Sequence[np.ndarray], distance: int
    ) -> "_Estimator":
        chunks = [chunk for part in parts for chunk in _split_into_chunks(part)]
        num_values = 1 << _CHUNK_BITS

        def count_chunk_values(batch: pa.RecordBatch) -> np.ndarray:
            bits = _bits(batch["node"])
            return np.array(
                [
                    np.bincount(_pack_bits(bits, chunk), None, num_values)
                    for chunk in chunks
                ]
            )

        counts = sum_over_batches(nodes, count_chunk_values, (len(chunks), num_values))
        shells = np.zeros((len(chunks), distance + 1, num_values), np.float32)
        shells[:, 0] = counts / max(counts[0].sum(), 1)
        for bit in range(_CHUNK_BITS):
            shells[:, 1:] += shells[:, :-1].take(
                np.arange(num_values) ^ 1 << bit, axis=2
            )
        return cls(parts, counts[0].sum(), shells)

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate each threshold's probe and verification cost, for ``allocate_thresholds``."""
        tables = iter(self.shells)
        radii = range(self.shells.shape[1])
        costs = np.zeros((len(self.parts), len(radii) + 1, len(bits)))
        for cost, part in zip(costs, self.parts):
            probs, *other_probs = (
                next(tables)[:, _pack_bits(bits, chunk)]
                for chunk in _split_into_chunks(part)
            )
            for chunk_probs in other_probs:
                probs = np.array(
                    [(probs[: r + 1] * chunk_probs[r::-1]).sum(axis=0) for r in radii]
                )
            probes = np.array(
                [[float(_hamming_ball_size(len(part), radius))] for radius in radii]
            )
            cost[1:] = PROBE_COST * probes + self.fingerprints * probs.cumsum(axis=0)
        return costs


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, flipped) for flipped in range(radius + 1))


@cache
def _build_flip_masks(width: int, flipped: int) -> np.ndarray:
    masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(width), flipped)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _split_into_chunks(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, -(-len(part) // _CHUNK_BITS))


def _bits(nodes: pa.StructArray) -> np.ndarray:
    fingerprints = nodes.field("key").to_numpy()
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _pack_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _count_bit_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
    bits = np.column_stack((_bits(batch["node"]), np.ones(len(batch))))
    return bits.T @ bits


def _entries(
    estimator: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and part, yield bucket entries for its own and its probed values."""
    parts = estimator.value.parts
    for batch in batches:
        nodes = batch["node"]
        bits = _bits(nodes)
        for part, thresholds in enumerate(
            allocate_thresholds(estimator.value.costs(bits))
        ):
            values = _pack_bits(bits, parts[part])
            indexed = np.ones(len(nodes), bool)
            columns = [values * len(parts) + part, nodes, indexed, thresholds >= 0]
            yield pa.record_batch(columns, names=_ENTRY_SCHEMA.names)
            for rows, probe_values in _iter_neighbours(
                values, thresholds, len(parts[part])
            ):
                probing = np.ones(len(rows), bool)
                columns = [
                    probe_values * len(parts) + part,
                    nodes.take(rows),
                    ~probing,
                    probing,
                ]
                yield pa.record_batch(columns, names=_ENTRY_SCHEMA.names)


def _iter_neighbours(
    values: np.ndarray, thresholds: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and the values within each row's threshold, excluding its own value."""
    for flipped in range(1, thresholds.max() + 1):
        masks = _build_flip_masks(width, flipped)
        rows = np.flatnonzero(thresholds >= flipped)
        for chunk in iter_chunk_slices(np.full(len(rows), len(masks)), _BATCH_ROWS):
            yield np.repeat(rows[chunk], len(masks)), (
                values[rows[chunk], None] ^ masks
            ).ravel()


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        tiles = batch["tile"].to_numpy()
        nodes = batch["node"]
        fingerprints = nodes.field("key").to_numpy().view(np.uint64)
        index_rows, probe_rows = (
            np.flatnonzero(batch[role]) for role in ("indexed", "probing")
        )
        starts = np.searchsorted(tiles[index_rows], tiles[probe_rows])
        counts = np.searchsorted(tiles[index_rows], tiles[probe_rows], "right") - starts
        roots = np.arange(len(batch))
        for chunk in iter_chunk_slices(counts, _BATCH_ROWS):
            left = np.repeat(probe_rows[chunk], counts[chunk])
            right = index_rows[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance
            )
            union_components(roots, left[is_match], right[is_match])
        members = np.flatnonzero(fingerprints[roots] != fingerprints)
        yield pa.record_batch(
            {"node": nodes.take(members), "parent": nodes.take(roots[members])}
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile spans two batches."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield batch[:last_tile_start]
        remainder = batch[last_tile_start:]
    if remainder is not None:
        yield remainder
