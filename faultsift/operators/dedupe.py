"""Deduplication by key, within a batch and against stored data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, lit, min_by, struct

from faultsift.operators.skew import prefilter_by_key_hash


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus ``aggregates`` over all the key's rows.

    Partial aggregation removes duplicates before the shuffle, so a hot key shuffles only one row
    per task. In a streaming query in update mode, this emits the current first row for each key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_columns), order_by).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(first_row, *(column.alias(name) for name, column in aggregates.items()))
        .select(*keys, "_first.*", *aggregates)
        .select(*df.columns, *aggregates)
    )


def keep_first_unseen(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row by ``order_by`` for each key that is not in ``stored_df``.

    Stored keys are unioned in as duplicates, so ``df`` is shuffled only once. They are
    prefiltered on the first key column, so a small batch never shuffles a large table.
    """
    seen_df = prefilter_by_key_hash(
        stored_df.select(*keys), df.select(keys[0])
    ).withColumn("_new", lit(False))
    union_df = df.withColumn("_new", lit(True)).unionByName(
        seen_df, allowMissingColumns=True
    )
    deduplicated_df = keep_first(union_df, keys, order_by, _all_new=bool_and("_new"))
    return deduplicated_df.filter("_all_new").select(*df.columns)
