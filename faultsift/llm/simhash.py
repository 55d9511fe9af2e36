"""Near-duplicate document detection with SimHash fingerprints (Charikar, STOC 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from faultsift.llm.arrays import (
    Words,
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    struct_array,
)
from faultsift.llm.components import get_node_id, make_node, find_connected_components
from faultsift.llm.frames import (
    quoted,
    make_temp_column_name,
    sanitize_text,
    with_text_results,
)
from faultsift.llm.hamming_join import find_hamming_edges
from faultsift.operators.skew import find_hot_keys_from_counts, salted_join
from faultsift.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of each full ``text`` as a signed integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are space-joined n-grams of
    ``shingle_words`` words; a shorter text is a single shingle. A bit is set if it is set in the
    XXH64 hashes of more than half the shingles. Null texts and texts without words get 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    compute = partial(_compute_fingerprints, shingle_words)
    return with_text_results(docs, compute, "fingerprint long", sanitize_text("text"))


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and a connected component's
    id is its smallest ``doc_id``. Fingerprints are deduplicated before the search, so duplicates
    add no search cost, and a salted join spreads the rows of hot fingerprints across tasks. Texts
    are read once and never shuffled.

    Null and empty texts share fingerprint 0 and are linked normally. Duplicate rows are preserved,
    and sharing an id does not link two texts. Rows with a null id are also linked; a component of
    only such rows has a null id. Other columns are ignored.
    """
    components_df = _with_components(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    return components_df.select(
        "doc_id", "fingerprint", get_node_id(col("root")).alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``simhash_components``.

    The row with the smallest ``doc_id`` is kept, with null ids sorted last. Ties are broken by
    text hash and then by the other columns, so exact duplicates also reduce to one row. Texts are
    shuffled once.
    """
    key_col = make_temp_column_name(docs, "_identity")
    rank_col = make_temp_column_name(docs, "_rank")
    dedup_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )
    keyed_df = docs.select("doc_id", "text", dedup_key.alias(key_col))
    components_df = _with_components(keyed_df, shingle_words, max_distance)
    canonical_keys_df = (
        components_df.groupBy("root").agg(F.min(key_col).alias(key_col)).select(key_col)
    )

    tiebreaker = to_json(
        struct(*(quoted(column) for column in docs.drop("text").columns))
    )
    window = Window.partitionBy(key_col).orderBy(tiebreaker)
    ranked_df = docs.withColumn(key_col, dedup_key).withColumn(
        rank_col, row_number().over(window)
    )
    return (
        ranked_df.filter(col(rank_col) == 1)
        .join(canonical_keys_df, key_col)
        .drop(key_col, rank_col)
    )


def _with_components(df: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Replace each ``text`` with its ``fingerprint`` and the ``root`` node of its component."""
    df = materialize(with_fingerprints(df, shingle_words).drop("text"))
    node = make_node(F.min("doc_id"), col("fingerprint")).alias("node")
    nodes = materialize(df.groupBy("fingerprint").agg(node, count("*").alias("copies")))
    roots = find_connected_components(
        nodes, find_hamming_edges(nodes, max_distance)
    ).select("fingerprint", "root")
    hot_keys = find_hot_keys_from_counts(nodes, ["fingerprint"], col("copies"))
    return salted_join(
        df, roots, ["fingerprint"], "inner", hot=hot_keys, spread_by="doc_id"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.StructArray:
    words = Words.split(texts)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = lengths_to_segment_ids(shingle_counts)
    lengths = np.minimum(words.counts, shingle_words)[text_indices]
    word_indices = concat_ranges(
        concat_ranges(lengths_to_offsets(words.counts)[:-1], shingle_counts), lengths
    )
    space = pa.scalar(b" ", words.values.type)
    shingles = pc.binary_join(
        list_array(words.values.take(word_indices), lengths), space
    )
    digests = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(HASH_SEED)
    )
    hashes = np.fromiter(digests, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)

    # Counting each text's byte values first takes 8 steps per hash instead of 64.
    bit_counts = [
        np.bincount(text_indices * 256 + values, None, 256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for values in hashes.T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    )
    return struct_array(fingerprint=bits.view("<i8"))
