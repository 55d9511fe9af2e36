"""Row numbers and running aggregates over groups of any size.

A window function sorts an entire group in one task. These operators instead range-partition each
group into ordered blocks. Each block is scanned by its own task, and only one summary row per
block is propagated to later blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id

from faultsift.session import materialize

BLOCK = "_block"


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` into balanced blocks and add the partition ID as ``BLOCK``.

    Range boundaries are sampled, so the result is materialized to keep the blocks stable across
    later reads and task retries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def with_running_sums(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum per key, including the current row, for each named expression in ``exprs``.

    Keys must be non-null, and ``BLOCK`` must be non-decreasing along ``order_by`` within each key.
    """
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = blocks_df.groupBy(*keys, BLOCK).agg(
        *(
            coalesce(F.sum(F.sum(expr)).over(prior_blocks), lit(0)).alias(
                f"_before_{name}"
            )
            for name, expr in exprs.items()
        )
    )
    running_sums = {
        name: col(f"_before_{name}") + F.sum(expr).over(block_window)
        for name, expr in exprs.items()
    }
    joined_df = blocks_df.join(offsets_df, [*keys, BLOCK])
    return joined_df.withColumns(running_sums).drop(
        BLOCK, *(f"_before_{name}" for name in exprs)
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add 1-based row numbers per key, or globally without keys. ``order_by`` must be unique."""
    return with_running_sums(
        assign_range_blocks(df, [*keys, *order_by]), keys, order_by, {name: lit(1)}
    )


def with_preceding_max(
    df: DataFrame, order_by: str, value_column: str, name: str
) -> DataFrame:
    """Add the max of ``value_column`` over preceding rows. ``order_by`` must be globally unique."""
    blocks_df = assign_range_blocks(df, [order_by])
    prior_blocks = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(BLOCK)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_df = blocks_df.groupBy(BLOCK).agg(
        F.max(F.max(value_column)).over(prior_blocks).alias(name)
    )
    preceding_max = greatest(name, F.max(value_column).over(block_window))
    return (
        blocks_df.join(prior_max_df, BLOCK).withColumn(name, preceding_max).drop(BLOCK)
    )
