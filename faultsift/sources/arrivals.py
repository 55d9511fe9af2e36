"""Detect new and changed input for incremental jobs.

File names and row numbers are not enough: files can arrive under any name, grow or be replaced,
and CSV rows are renumbered on every read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import md5, struct, to_json, unhex, unix_millis

from faultsift.operators.ordered import with_row_numbers
from faultsift.schemas import LONG, TEXT, schema_of
from faultsift.sources.tables import Location, read_files, require_table_path

FILE_VERSION_SCHEMA = schema_of(path=TEXT, length=LONG, modified_ms=LONG)


class PendingFiles:
    """Table files that are not in ``processed_files`` or whose size or modification time changed.

    Record ``files`` as processed once they have been applied. Spark lists a table's files on the
    driver, and only the pending entries of that listing are collected here.
    """

    def __init__(
        self, spark: SparkSession, data: Location, name: str, processed_files: DataFrame
    ) -> None:
        self._spark = spark
        self._name = name
        self._path = require_table_path(spark, data, name)
        current_files = spark.read.load(self._path, "binaryFile").select(
            "path", "length", unix_millis("modificationTime").alias("modified_ms")
        )
        pending_files = current_files.join(
            processed_files, FILE_VERSION_SCHEMA.fieldNames(), "anti"
        ).toArrow()
        self._paths = pending_files["path"].to_pylist()
        self.files = spark.createDataFrame(pending_files, FILE_VERSION_SCHEMA)

    def __bool__(self) -> bool:
        return bool(self._paths)

    def rows(self) -> DataFrame:
        """Read the pending files, adding ``file_name`` if sequence numbers are assigned on read."""
        return read_files(self._spark, self._path, self._name, self._paths)


def digest(columns: Sequence[str]) -> Column:
    """Return a 128-bit MD5 hash of the column values."""
    return unhex(md5(to_json(struct(*columns))))


def with_occurrence(
    df: DataFrame, hash_columns: Sequence[str], order_by: str
) -> DataFrame:
    """Add a ``digest`` of ``hash_columns`` and an ``occurrence`` row number within each digest.

    If ``hash_columns`` includes the file name, the pair is a row key that is stable across reads.
    """
    df = df.withColumn("digest", digest(hash_columns))
    return with_row_numbers(df, ["digest"], [order_by], "occurrence")
