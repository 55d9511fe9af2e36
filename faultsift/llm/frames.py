"""Helpers for deriving columns from text with Arrow UDFs, leaving other columns unchanged."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from faultsift.llm.arrays import iter_text_slices
from faultsift.session import ship_library

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(F.col(name).cast("string")), lit(""))


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_text_struct(
    df: DataFrame,
    name: str,
    compute: Callable[..., pa.StructArray],
    schema: str,
    text_col: Column,
    *extra_cols: Column,
    run_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add a struct column ``name`` of type ``schema`` by applying ``compute`` to each row's text.

    ``compute`` receives Arrow arrays of ``text_col`` and ``extra_cols`` in chunks of about
    ``run_bytes`` of text; a text is never split across chunks. No other column leaves the JVM, and
    nothing is shuffled.
    """

    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_slices(columns[0], run_bytes)
        return pa.concat_arrays(
            [compute(*(col[chunk] for col in columns)) for chunk in chunks]
        )

    ship_library(df.sparkSession)
    configure_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Catalyst does not duplicate it in each filter on its result.
    compute_udf = arrow_udf(compute_in_chunks, schema).asNondeterministic()
    return df.withColumn(name, compute_udf(text_col, *extra_cols))


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace the struct column ``name`` with its fields, overwriting columns of the same name."""
    fields = {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    return df.withColumns(fields).drop(name)


def with_text_results(
    df: DataFrame,
    compute: Callable[..., pa.StructArray],
    schema: str,
    *input_cols: Column,
) -> DataFrame:
    """Apply ``with_text_struct`` and flatten the result into one column per field."""
    temp_col = make_temp_column_name(df, "_results")
    return flatten_struct(
        with_text_struct(df, temp_col, compute, schema, *input_cols), temp_col
    )
