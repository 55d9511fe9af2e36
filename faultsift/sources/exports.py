"""Write results as Parquet, CSV and JSON Lines, and read them back.

Writers back up their previous output under ``_earlier`` before replacing it, and refuse to
overwrite a path that contains any other data.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from faultsift.session import run_concurrently
from faultsift.sources import files
from faultsift.sources.tables import CSV_DIALECT


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` and read it back."""
    rows.write.parquet(files.prepare_output_path(rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_jsonl(rows: DataFrame, path: str) -> DataFrame:
    """Replace the UTF-8 JSON Lines files at ``path`` and read them back."""
    rows.write.json(
        files.prepare_output_path(rows.sparkSession, path), ignoreNullFields=False
    )
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the CSV files at ``path``. Writes headers; keeps whitespace, quotes and newlines."""
    rows.write.options(**CSV_DIALECT).partitionBy(*partition_by).csv(
        files.prepare_output_path(rows.sparkSession, path),
        header=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Recursively read ``write_csv`` output. Columns are strings unless a schema is given."""
    return spark.read.options(**CSV_DIALECT).csv(
        path,
        schema,
        header=True,
        lineSep="\n",
        multiLine=True,
        recursiveFileLookup=True,
    )


def write_matrices(matrix: DataFrame, features: Sequence[str], folder: str) -> None:
    """Write ``X_train``, ``X_test``, ``y_train``, ``y_test`` and ``feature_names.json``.

    ``matrix`` must be materialized. Nothing is shuffled on the way out, so part file n of a
    feature folder and part file n of its label folder hold the same episodes in the same order.
    """
    writes = []
    for split in ("train", "test"):
        split_df = matrix.filter(col("split") == split)
        writes.append(
            partial(write_csv, split_df.select(*features), f"{folder}/X_{split}")
        )
        writes.append(
            partial(write_csv, split_df.select("failure_mode"), f"{folder}/y_{split}")
        )
    run_concurrently(matrix.sparkSession, *writes)
    files.write_json(
        matrix.sparkSession, f"{folder}/feature_names.json", list(features)
    )


def verify_matrices(spark: SparkSession, features: Sequence[str], folder: str) -> None:
    """Validate that each feature matrix has exactly these columns and its labels' row count."""

    def read_shape(name: str) -> tuple[int, list[str]]:
        df = read_csv(spark, f"{folder}/{name}")
        return df.count(), df.columns

    names = ("X_train", "y_train", "X_test", "y_test")
    shapes = dict(
        zip(
            names,
            run_concurrently(spark, *(partial(read_shape, name) for name in names)),
        )
    )
    for split in ("train", "test"):
        (feature_row_count, columns), (label_row_count, _) = (
            shapes[f"X_{split}"],
            shapes[f"y_{split}"],
        )
        if columns != list(features):
            raise ValueError(f"X_{split} in {folder} has the columns {columns}")
        if feature_row_count != label_row_count:
            raise ValueError(
                f"X_{split} has {feature_row_count} rows, but y_{split} has {label_row_count}"
            )
