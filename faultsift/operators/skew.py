"""Hot key detection, salting and prefiltering for skewed joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
A join against an aggregate on the same key does not qualify, so those joins are salted here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

HOT_KEY_ROW_THRESHOLD = 200_000
MAX_HOT_KEYS = 1_000

# Maximum number of 8-byte hashes to broadcast.
MAX_BROADCAST_HASHES = 2_000_000

# Bloom filter size in 64-bit words; enough to reject most non-matching rows at ten million keys.
SIEVE_WORDS = 1 << 20

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 200


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> list[int]:
    """Hashes of the keys with more than about ``faultsift.hotKeyRows`` rows.

    The list only steers how ``salted_join`` spreads its work and never changes a result. A key
    beyond the largest ``MAX_HOT_KEYS`` holds under a thousandth of the rows. A caller that knows
    the ``row_count`` saves the search in a table too small to have a hot key.
    """
    threshold = _get_hot_key_threshold(rows)
    if row_count is not None and row_count <= threshold:
        return []
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return find_hot_keys_from_counts(counts, keys, col("count") / fraction)


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], size: Column
) -> list[int]:
    """Return hot key hashes like ``find_hot_keys``, given each key's row count in ``size``."""
    hot_keys_df = counts.filter(size > _get_hot_key_threshold(counts)).orderBy(
        size.desc()
    )
    return [
        key_hash
        for (key_hash,) in hot_keys_df.select(xxhash64(*keys)).take(MAX_HOT_KEYS)
    ]


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get("faultsift.hotKeyRows", str(HOT_KEY_ROW_THRESHOLD))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    hot: Sequence[int],
    spread_by: str,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key (inner, left, semi or anti join).

    Rows with ``hot`` keys are salted on ``spread_by`` to distribute them across all shuffle
    partitions. Only the lookup rows for those keys are replicated, once per salt value.
    """
    if not hot:
        return rows.join(lookup, list(keys), how)
    num_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = when(xxhash64(*keys).isin(list(hot)), num_salts).otherwise(1)
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), salts_per_key))
    replicated_df = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_key_hash(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``keys_df`` on its columns, without shuffling them.

    If there are too many distinct key hashes to broadcast, all rows are returned.
    """
    key_hash = xxhash64(*keys_df.columns)
    hashes = (
        keys_df.select(key_hash.alias("_hash"))
        .distinct()
        .limit(MAX_BROADCAST_HASHES + 1)
        .toArrow()
    )
    if len(hashes) > MAX_BROADCAST_HASHES:
        return rows
    hashes_df = rows.sparkSession.createDataFrame(hashes)
    return rows.join(broadcast(hashes_df), key_hash == col("_hash"), "semi")


def prefilter_by_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter rows like ``prefilter_by_key_hash``, using a Bloom filter of bounded size.

    Each key sets three bits in one word. The false positive rate grows with the number of keys.
    """
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys_df.columns)})"
    word_index = expr(f"shiftrightunsigned({hash_sql}, 18) % {SIEVE_WORDS}")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return rows.join(broadcast(bloom_df), might_contain, "semi")
