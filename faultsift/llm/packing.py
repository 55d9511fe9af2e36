"""Pack documents into training sequences using the minimum bin slack heuristic.

For each bin, a subset-sum over the remaining lengths finds the fullest combination, which is then
removed (Gupta and Ho, 1999). Pieces of equal length are interchangeable, so the search only needs
the corpus's length histogram, which has at most ``capacity`` entries. The whole corpus is therefore
solved as one bin packing problem, and Spark assigns the pieces to their planned positions.
"""

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from faultsift.llm import arrays
from faultsift.llm.frames import (
    configure_arrow_batch_size,
    sanitize_text,
    with_text_results,
)
from faultsift.llm.tokens import ENCODE_BYTES, Encoder
from faultsift.operators.batches import map_batches
from faultsift.operators.ordered import BLOCK, with_running_sums
from faultsift.schemas import LONG, schema_of
from faultsift.session import materialize, create_local_dataframe

CAPACITY = 2048

# Broadcast the packing plan up to this many rows. Its size grows with the capacity, not the corpus.
_MAX_BROADCAST_PLACEMENTS = 1_000_000

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)
_PLACEMENT_SCHEMA = schema_of(
    length=LONG,
    first_rank=LONG,
    end_rank=LONG,
    per_bin=LONG,
    first_bin=LONG,
    first_offset=LONG,
)


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY, with_ids: bool = True
) -> DataFrame:
    """Encode each ``text`` and pack the documents into sequences of up to ``capacity`` tokens.

    The number of sequences is minimised heuristically. Only documents longer than ``capacity`` are
    split: the first piece holds the remainder, and all others are full.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), its ``start`` in the document,
    ``length``, ``ids_crc32`` (over its token ids as little-endian 32-bit integers), ``sequence_id``
    and the ``offset`` in that sequence. ``with_ids`` adds ``ids``, as bytes of the encoder's
    ``id_type``; when it is false, no tokens are stored or shuffled.

    Null or empty text encodes to just the end token. Every row is packed, including duplicates and
    rows with a null id. Pieces of equal length are interchangeable. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    pieces = _encode_and_split(docs, encoder, capacity, with_ids)
    pieces = materialize(pieces.withColumn("row", monotonically_increasing_id()))
    histogram = dict(
        zip(*pieces.groupBy("length").count().toArrow().to_pydict().values())
    )

    spark = docs.sparkSession
    # Rank the n pieces of each length in sqrt(n) blocks, so each window has about sqrt(n) rows.
    block_counts = ((length, isqrt(count)) for length, count in histogram.items())
    block_counts = create_local_dataframe(
        spark, block_counts, schema_of(length=LONG, blocks=LONG)
    )
    blocks = pieces.join(broadcast(block_counts), "length")
    blocks = blocks.withColumn(BLOCK, pmod(xxhash64("row"), col("blocks")))
    ranked = with_running_sums(
        blocks, ["length"], ["doc_id", "piece", "row"], {"rank": lit(1)}
    )

    plan = list(_places(histogram, capacity))
    placements = create_local_dataframe(spark, plan, _PLACEMENT_SCHEMA)
    placements = (
        broadcast(placements) if len(plan) <= _MAX_BROADCAST_PLACEMENTS else placements
    )
    assigned = ranked.join(placements, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.select(
        *_PIECE_SCHEMA.names,
        expr("first_bin + (rank - first_rank) DIV per_bin").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % per_bin * length").alias("offset"),
        *(["ids"] if with_ids else []),
    )


def assemble_sequences(pieces: DataFrame, encoder: Encoder) -> DataFrame:
    """Group packed pieces by ``sequence_id`` into ``doc_ids``, ``lengths`` and ``input_ids``."""
    id_type = encoder.id_type

    def unpack_ids(packed: pa.Array) -> pa.Array:
        content, offsets = arrays.get_text_buffers(packed)
        ids = content.view(id_type).astype(np.int32)
        counts = np.diff(offsets) // id_type.itemsize
        return arrays.struct_array(input_ids=arrays.list_array(ids, counts))

    members = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(members.alias("members"))
    packed_ids = aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x))
    return with_text_results(
        sequences, unpack_ids, "input_ids array<int>", packed_ids
    ).select(
        "sequence_id",
        col("members.doc_id").alias("doc_ids"),
        col("members.length").alias("lengths"),
        "input_ids",
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length) and their bin counts, fullest first.

    A pattern stays the fullest until its pieces run out, so it is repeated as often as possible.
    The limiting length is then left with under half its pieces and fewer than ``capacity``, which
    bounds the number of patterns regardless of corpus size.
    """
    available = dict(histogram)
    lengths = sorted(histogram)
    best_fill = capacity
    while lengths:
        # On ties, prefer a pattern with the longest piece, to keep short pieces for later bins.
        longest = lengths[-1]
        available[longest] -= 1
        fill, pattern = _solve_subset_sum(lengths, available, best_fill - longest)
        available[longest] += 1
        pattern[longest] += 1
        if fill + longest < best_fill:
            best_fill, alternative = _solve_subset_sum(lengths, available, best_fill)
            pattern = alternative if best_fill > fill + longest else pattern
        num_bins = min(
            available[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            available[length] -= num_bins * copies
            if not available[length]:
                lengths.remove(length)
        yield pattern, num_bins


def _solve_subset_sum(
    lengths: list[int], available: Mapping[int, int], capacity: int
) -> tuple[int, Counter]:
    """Return the largest reachable sum up to ``capacity`` and the piece counts that produce it.

    Uses a bitset in which bit s is set if sum s is reachable.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        remaining = min(available[length], capacity // length)
        group_size = 1
        # Binary decomposition: groups of 1, 2, 4, ... copies can represent any count.
        while remaining:
            copies = min(group_size, remaining)
            steps.append((reachable, length, copies))
            reachable = (reachable | reachable << length * copies) & mask
            remaining = remaining - copies
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    target = best_sum = reachable.bit_length() - 1
    pattern = Counter()
    for prev_reachable, length, copies in reversed(steps):
        if not prev_reachable >> target & 1:
            pattern[length] += copies
            target -= length * copies
    return best_sum, pattern


def _places(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield one placement per pattern and length, mapping piece ranks to bins and offsets."""
    next_rank = dict.fromkeys(histogram, 1)
    first_bin = 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += num_bins * copies
            yield length, first_rank, next_rank[length], copies, first_bin, offset
            offset += length * copies
        first_bin += num_bins


def _encode_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int, with_ids: bool
) -> DataFrame:
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_text_slices(batch["text"], ENCODE_BYTES):
                ids, sizes = broadcast_encoder.value.encode(batch["text"][chunk])
                yield _build_piece_batch(batch["doc_id"][chunk], ids, sizes, capacity)

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    schema = (
        _PIECE_SCHEMA.append(pa.field("ids", pa.binary()))
        if with_ids
        else _PIECE_SCHEMA
    )
    return map_batches(texts, encode_batches, schema)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-sizes // capacity)
    doc_indices = arrays.lengths_to_segment_ids(counts)
    piece_indices = arrays.concat_ranges(np.zeros_like(counts), counts)
    lengths = np.where(
        piece_indices == 0, (sizes[doc_indices] - 1) % capacity + 1, capacity
    )
    bounds = arrays.lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices,
            "start": bounds[:-1] - arrays.lengths_to_offsets(sizes)[doc_indices],
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(ids.astype("<u4"), bounds[1:-1])
            ],
            "ids": arrays.binary_array(ids, bounds),
        }
    )
