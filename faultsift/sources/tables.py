"""Locate input tables and read them in batch or streaming mode."""

import os
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    split_part,
    struct,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, StructField

from faultsift.functions.text import number, or_null
from faultsift.operators.columns import require_columns
from faultsift.schemas import (
    DOUBLE,
    LANDED_LINE_SCHEMA,
    LONG,
    TABLE_SCHEMAS,
    TEXT,
    schema_of,
)
from faultsift.session import create_local_dataframe
from faultsift.sources import files

# Either a folder containing the tables by name, or a mapping from table name to path.
Location = str | os.PathLike | Mapping[str, str]

# Fields are quoted with double quotes, and embedded quotes are escaped by doubling.
CSV_DIALECT = {"quote": '"', "escape": '"'}

# Input name of the landing folder, which has one subfolder of text files per feed.
LANDING_FOLDER = "landing_files"

# Tables that are expensive to parse, mapped to an evenly distributed repartition key.
_TEXT_TABLES = {
    "metric_samples": "ingest_seq",
    "log_lines": "ingest_seq",
    "landing_lines": "line_seq",
    "unlabelled_lines": "line_seq",
}

# Only log messages can contain newlines; all other CSV files are splittable.
_MULTILINE_TABLE = "log_lines"

# Spark config key. Set to true if no log message contains a newline, to make log files splittable.
SINGLE_LINE_CSV = "faultsift.singleLineCsv"

# Column identifying each row's input split in streams that have no sequence numbers.
SPLIT_COLUMN = "_split"

# Rows per row group above which parsing on all cores outweighs the cost of the shuffle.
REPARTITION_ROW_THRESHOLD = 200_000

_SUFFIXES = (".parquet", ".csv", ".jsonl", ".json", "")
_BYTES_PER_FILE = 1 << 40
_ROWS_PER_TASK = 1 << 33
_ROWS_PER_BATCH = 1 << 37
_FILE_NAME_COLUMN = "_file_name"


def find_table(spark: SparkSession, data: Location, name: str) -> str | None:
    """Return the path of a table's file or folder, or None if it is not found."""
    if isinstance(data, Mapping):
        return str(data[name]).rstrip("/") if name in data else None
    candidates = (f"{str(data).rstrip('/')}/{name}{suffix}" for suffix in _SUFFIXES)
    return next((path for path in candidates if files.exists(spark, path)), None)


def require_table_path(spark: SparkSession, data: Location, name: str) -> str:
    """Like ``find_table``, but raise ``FileNotFoundError`` if the table is missing."""
    path = find_table(spark, data, name)
    if path is None:
        raise FileNotFoundError(f"There is no table {name} in {data}")
    return path


def read_table(
    spark: SparkSession, data: Location, name: str, spread: bool = True
) -> DataFrame:
    """Read a table with its declared schema; raise if a column is missing.

    The format is inferred from the extension: ``.csv`` (with header), ``.jsonl``, ``.json`` (one
    array of values, for a single-column table), and Parquet otherwise.

    If ``spread`` is true, a text table stored as one unsplittable file is repartitioned across
    all cores. Disabling it is faster when only counting rows.
    """
    path = require_table_path(spark, data, name)
    df = _apply_declared_schema(_scan(spark, path, name), path, name)
    return _repartition_if_unsplittable(df, path, name) if spread else df


def read_files(
    spark: SparkSession, path: str, name: str, file_paths: Sequence[str]
) -> DataFrame:
    """Read selected files of a table, adding ``file_name`` if they lack sequence numbers."""
    df = _scan(
        spark,
        path,
        name,
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in file_paths],
    )
    extra_columns = (
        [col(_FILE_NAME_COLUMN).alias("file_name")]
        if _FILE_NAME_COLUMN in df.columns
        else []
    )
    return _repartition_if_unsplittable(
        _apply_declared_schema(df, path, name, extra_columns), path, name
    )


def read_landed_lines(spark: SparkSession, data: Location) -> DataFrame:
    """Read lines from the ``landing_files`` folder, falling back to the ``landing_lines`` table.

    The feed is taken from each file's ``<feed>/<name>`` path, and path order defines arrival order.
    """
    folder = find_table(spark, data, LANDING_FOLDER)
    if folder is None:
        return read_table(spark, data, "landing_lines")
    lines = spark.read.text(f"{folder}/*/*").select(*_landed_columns(), "_metadata")
    return _with_file_order(lines, "line_seq").select(*LANDED_LINE_SCHEMA.fieldNames())


def stream_landed_lines(
    spark: SparkSession, data: Location, files_per_batch: int | None
) -> DataFrame:
    """Stream the same lines as ``read_landed_lines``. Apply ``with_arrival_sequence`` per batch."""
    folder = find_table(spark, data, LANDING_FOLDER)
    if folder is None:
        return stream_table(spark, data, "landing_lines", files_per_batch)
    lines = _stream_reader(spark, files_per_batch).text(f"{folder}/*/*")
    return lines.select(_batch_time().alias("line_seq"), *_landed_columns(), _split())


def stream_table(
    spark: SparkSession, data: Location, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet, CSV or JSON Lines table as a file stream with its declared schema.

    CSV rows without an ``ingest_seq`` get a placeholder that only identifies their micro-batch,
    until ``with_arrival_sequence`` assigns sequence numbers.
    """
    path = require_table_path(spark, data, name)
    schema = TABLE_SCHEMAS[name]
    reader = _stream_reader(spark, files_per_batch)
    # The file source requires a folder or glob, so express a single file as a glob pattern.
    source = f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    if path.endswith(".json"):
        raise ValueError(f"Streams read Parquet, CSV or JSON Lines files, not {path}")
    if not path.endswith(".csv"):
        df = reader.load(
            source, "json" if path.endswith(".jsonl") else "parquet", schema
        )
        return _repartition_if_unsplittable(df, path, name)

    # All headers must match the existing files, or the declared columns if there are no files yet.
    header = [column for column in schema.fieldNames() if column != "ingest_seq"]
    with suppress(AnalysisException):
        header = _read_csv_header(spark.read, [path]) or header
    df = reader.csv(
        source, schema_of(**dict.fromkeys(header, TEXT)), **_csv_options(spark, name)
    )
    if not _lacks_ingest_seq(df, name):
        return _apply_declared_schema(df, path, name)
    return _apply_declared_schema(
        df.withColumn("ingest_seq", _batch_time()), path, name, [_split()]
    )


def with_arrival_sequence(
    df: DataFrame, batch_id: int, seq_column: str = "ingest_seq"
) -> DataFrame:
    """Assign sequence numbers by file path and position, above those of all earlier micro-batches.

    Existing sequence numbers are preserved. Rows without them must still be in scan order.
    """
    if SPLIT_COLUMN not in df.columns:
        return df
    df = df.withColumn(seq_column, monotonically_increasing_id())
    preceding_splits = Window.orderBy(SPLIT_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_seq = batch_id * _ROWS_PER_BATCH + zeroifnull(
        F.sum(count("*")).over(preceding_splits)
    )
    offsets_df = df.groupBy(SPLIT_COLUMN).agg(
        (start_seq - F.min(seq_column)).alias("_shift")
    )
    sequenced_df = df.join(offsets_df, SPLIT_COLUMN).withColumn(
        seq_column, col(seq_column) + col("_shift")
    )
    return sequenced_df.drop(SPLIT_COLUMN, "_shift")


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _batch_time() -> Column:
    """Return the micro-batch timestamp, which is stable on replay and increases with each batch."""
    return unix_micros(current_timestamp())


def _split() -> Column:
    return struct("_metadata.file_path", "_metadata.file_block_start").alias(
        SPLIT_COLUMN
    )


def _landed_columns() -> list[Column]:
    feed = split_part("_metadata.file_path", lit("/"), lit(-2))
    return [feed.alias("feed"), col("_metadata.file_name"), col("value").alias("line")]


def _lacks_ingest_seq(df: DataFrame, name: str) -> bool:
    return (
        "ingest_seq" in TABLE_SCHEMAS[name].fieldNames()
        and "ingest_seq" not in df.columns
    )


def _csv_options(spark: SparkSession, name: str) -> dict:
    is_multiline = (
        name == _MULTILINE_TABLE and spark.conf.get(SINGLE_LINE_CSV, "false") != "true"
    )
    return {
        **CSV_DIALECT,
        "header": True,
        "enforceSchema": False,
        "multiLine": is_multiline,
    }


def _read_csv_header(reader: DataFrameReader, paths: list[str]) -> list[str]:
    return reader.csv(paths, header=True, **CSV_DIALECT).columns


def _scan(
    spark: SparkSession, path: str, name: str, file_paths: Sequence[str] = ()
) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    paths = list(file_paths) or [path]
    reader = spark.read
    if file_paths and files.exists(spark, path) and not files.is_file(spark, path):
        reader = reader.option("basePath", path)
    if path.endswith(".csv"):
        csv_schema = schema_of(**dict.fromkeys(_read_csv_header(reader, paths), TEXT))
        df = reader.csv(paths, csv_schema, **_csv_options(spark, name))
        return _with_file_order(df, "ingest_seq") if _lacks_ingest_seq(df, name) else df
    if path.endswith(".jsonl"):
        return reader.schema(schema).json(paths, mode="FAILFAST")
    if path.endswith(".json"):
        (field,) = schema.fields
        values = explode(
            from_json("value", ArrayType(field.dataType), {"mode": "FAILFAST"})
        )
        return reader.text(paths, wholetext=True).select(values.alias(field.name))
    return reader.parquet(*paths)


def _apply_declared_schema(
    df: DataFrame, path: str, name: str, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    source_schema = df.schema
    if source_schema == schema and not extra_columns:
        return df
    require_columns(df, schema.fieldNames(), f"Table {name} at {path}")
    typed_columns = (
        _cast_to_declared_type(field, source_schema[field.name].dataType)
        for field in schema
    )
    return df.select(*typed_columns, *extra_columns)


def _repartition_if_unsplittable(df: DataFrame, path: str, name: str) -> DataFrame:
    spark = df.sparkSession
    if name not in _TEXT_TABLES or not files.is_file(spark, path):
        return df
    parallelism = spark.sparkContext.defaultParallelism
    if path.endswith(".parquet"):
        row_count, row_groups = files.read_parquet_counts(spark, path)
        needs_repartition = (
            3 * row_groups <= parallelism
            and row_count > row_groups * REPARTITION_ROW_THRESHOLD
        )
    else:
        needs_repartition = (
            path.endswith(".csv") and _csv_options(spark, name)["multiLine"]
        )
    return df.repartition(parallelism, _TEXT_TABLES[name]) if needs_repartition else df


def _cast_to_declared_type(field: StructField, source_type: DataType) -> Column:
    if source_type != TEXT or field.dataType == TEXT:
        return col(field.name).cast(field.dataType)
    if field.dataType == DOUBLE:
        return number(field.name).alias(field.name)
    return or_null(field.name).try_cast(field.dataType).alias(field.name)


def _with_file_order(df: DataFrame, seq_column: str) -> DataFrame:
    """Add non-consecutive sequence numbers to a file scan, ordered by file path and position.

    A split has fewer rows than bytes, so its byte offset plus the row index within the task keeps
    a file's splits from overlapping without a shuffle. Reuses Spark's existing file listing.
    """
    offsets_df = create_local_dataframe(
        df.sparkSession,
        (
            (path, index * _BYTES_PER_FILE)
            for index, path in enumerate(sorted(df.inputFiles()))
        ),
        schema_of(_file=TEXT, _file_start=LONG),
    )
    position = (
        col("_metadata.file_block_start")
        + monotonically_increasing_id() % _ROWS_PER_TASK
    )
    file_path = _strip_scheme("_metadata.file_path")
    file_name = col("_metadata.file_name")
    indexed_df = df.withColumns(
        {"_file": file_path, _FILE_NAME_COLUMN: file_name, seq_column: position}
    )
    joined_df = indexed_df.join(
        offsets_df.withColumn("_file", _strip_scheme("_file")), "_file", "left"
    )
    file_offset = coalesce(
        "_file_start", raise_error(concat(lit("Unlisted file "), "_file"))
    )
    return joined_df.withColumn(seq_column, file_offset + col(seq_column)).drop(
        "_file", "_file_start"
    )


def _strip_scheme(uri: str) -> Column:
    return regexp_replace(uri, r"\A[^/]*/+", "")
