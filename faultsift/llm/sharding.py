"""Balanced, consistent assignment of rows to shards using a permutation-based lookup table.

The table follows Maglev hashing (Eisenbud et al., NSDI 2016). Slot counts differ by at most one
between shards, and adding or removing a shard moves few rows between the others.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from faultsift.operators.columns import require_columns

TABLE_SLOTS = 65_537

# The table is broadcast, so its size is bounded; it never depends on the data.
MAX_TABLE_SLOTS = 2_000_003


def shard_names(count: int) -> list[str]:
    """Return ``count`` sequential shard names. Existing names are stable as ``count`` grows."""
    return [f"shard-{index:05d}" for index in range(count)]


def assign_slots(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[str]:
    """Return each slot's shard. Shards claim preferred free slots round-robin in name order."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("There must be at least one shard, and no name may repeat")
    if not max(2, len(shards)) <= slots <= MAX_TABLE_SLOTS:
        raise ValueError(
            f"The table needs a slot per shard, and {MAX_TABLE_SLOTS} slots at most"
        )
    if any(slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)):
        raise ValueError(f"The number of slots must be prime, which {slots} is not")
    shard_by_slot: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _preferences(shard, slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def _preferences(shard: str, slots: int) -> Iterator[int]:
    """Return a shard's slot permutation. ``slots`` is prime, so any stride visits each once."""
    start, stride = divmod(
        int(hashlib.sha256(shard.encode()).hexdigest(), 16), slots - 1
    )
    return ((start + step * (stride + 1)) % slots for step in range(slots))


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], slots: int = TABLE_SLOTS
) -> DataFrame:
    """Build a DataFrame that maps each ``slot`` to its ``shard``."""
    shard_indices = {shard: index for index, shard in enumerate(shards)}
    assignments_json = json.dumps(
        [shard_indices[shard] for shard in assign_slots(shards, slots)]
    )
    names = from_json(lit(json.dumps(list(shards))), "array<string>")
    lookup_df = spark.range(1).select(
        posexplode(from_json(lit(assignments_json), "array<int>"))
    )
    return lookup_df.select(col("pos").alias("slot"), names[col("col")].alias("shard"))


def assign_shards(
    rows: DataFrame,
    shards: Sequence[str],
    keys: Sequence[str] = ("doc_id",),
    slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Add the ``slot`` to which each row's ``keys`` hash, and the ``shard`` that owns the slot.

    Assignment takes one hash and one lookup per row, with no shuffle. Use at least 100 ``slots``
    per shard to keep the imbalance under 1%.

    Rows with equal keys, including duplicates, go to the same shard. Null is a valid key, and keys
    of any length are hashed in full. Existing ``slot`` and ``shard`` columns are overwritten.
    """
    require_columns(rows, keys, "The table to shard")
    lookup_df = build_lookup_table(rows.sparkSession, shards, slots)
    slot = pmod(xxhash64(*keys), lit(slots)).cast("int")
    hashed_df = rows.withColumn("slot", slot).drop("shard")
    sharded_df = hashed_df.join(
        broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"], "left"
    )
    return sharded_df.drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to a new ``folder`` as Parquet, partitioned by shard.

    A shard too large for one task, for example because of a hot key, is split into several files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
