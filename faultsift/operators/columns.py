"""Helpers for working with DataFrame columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer, inline, struct, when


def require_columns(
    df: DataFrame, columns: Iterable[str], table_description: str
) -> None:
    """Raise a ``ValueError`` listing the required columns missing from ``df``, if any."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(
            f"{table_description} lacks required columns: {', '.join(missing)}"
        )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so later filters do not recompute it.

    Catalyst inlines a projected expression into every filter it pushes down, but does not
    inline the output of a generator.
    """
    return df.withColumn(name, expr).withColumn(name, explode_outer(array(name)))


def split_codegen_methods(expr: Column) -> Column:
    """Wrap a large expression so it compiles to several JVM methods. Its value is unchanged.

    Whole-stage code generation never splits a projection, and the JVM does not JIT-compile methods
    over 8,000 bytes. A lambda makes Spark compile the projection separately, as smaller methods.
    """
    return when(F.expr("exists(array(true), always -> always)"), expr)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_and_unpivot(
    grouped: GroupedData, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Aggregate once, then emit one row per group for each name-to-aggregate mapping."""
    structs = [
        struct(*(expr.alias(name) for name, expr in spec.items())) for spec in row_specs
    ]
    aggregated_df = grouped.agg(array(*structs).alias("_rows"))
    return aggregated_df.select(*aggregated_df.columns[:-1], inline("_rows"))
