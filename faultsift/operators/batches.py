"""Helpers for running NumPy code over the Arrow batches of each partition."""

from collections.abc import Callable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultsift.session import ship_library


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``map_fn`` to each partition's Arrow batches and cast the output to ``schema``."""

    def map_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.select(schema.names).cast(schema) for batch in map_fn(batches))

    ship_library(df.sparkSession)
    return df.mapInArrow(map_and_cast, from_arrow_schema(schema))


def sum_over_batches(
    df: DataFrame,
    agg_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``agg_fn`` over all batches. Tasks compute partial sums; only the total is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = sum(map(agg_fn, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(subtotal)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": subtotal[nonzero_indices]}
        )

    partial_df = map_batches(
        df, sum_partition, pa.schema({"cell": pa.int64(), "amount": pa.float64()})
    )
    sums = partial_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(prod(shape))
    total[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return total.reshape(shape)
