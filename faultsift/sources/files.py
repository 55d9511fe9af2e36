"""Helpers for markers and small files on any Hadoop file system (local, HDFS, object store)."""

import json
import uuid
from collections.abc import Iterable
from contextlib import closing
from itertools import islice

from pyspark.sql import SparkSession

_VALUES_PER_WRITE = 50_000


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return sorted(
        x.getPath().getName() for x in fs.listStatus(hadoop_path) if x.isDirectory()
    )


def read_parquet_counts(spark: SparkSession, path: str) -> tuple[int, int]:
    """Read the row count and row group count from a Parquet file's footer."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    reader_class = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    with closing(reader_class.open(fs.getConf(), hadoop_path)) as reader:
        return reader.getRecordCount(), reader.getRowGroups().size()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    write_bytes(spark, path, b"")


def prepare_output_path(spark: SparkSession, path: str) -> str:
    """Back up any previous output at ``path`` before writing; raise if it contains other data."""
    parent, slash, name = path.rpartition("/")
    marker = f"{parent}{slash}_outputs/{name}"
    if not exists(spark, marker):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} is not the output of an earlier run; it is left alone."
            )
        touch(spark, marker)
    return back_up_existing_output(spark, path)


def back_up_existing_output(spark: SparkSession, path: str) -> str:
    """Move existing output to ``_earlier/<name>/<number>`` in its parent and return ``path``.

    Nothing is deleted, so previous results survive a run that fails partway through.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        parent, slash, name = path.rpartition("/")
        backup_dir = f"{parent}{slash}_earlier/{name}/"
        _, backup_path = _resolve_hadoop_path(
            spark, f"{backup_dir}{count_numbered_paths(spark, backup_dir, '')}"
        )
        if not (
            fs.mkdirs(backup_path.getParent()) and fs.rename(hadoop_path, backup_path)
        ):
            raise OSError(
                f"{path} could not be kept as {backup_path.toString()}; it is left alone."
            )
    return path


def count_numbered_paths(spark: SparkSession, before: str, after: str) -> int:
    """Count the existing paths ``{before}0{after}``, ``{before}1{after}``, ..., assuming no gaps.

    Exponential search needs only a few lookups, whereas listing cost grows linearly with the count.
    """
    low, high = 0, 1
    while exists(spark, f"{before}{high - 1}{after}"):
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        if exists(spark, f"{before}{middle - 1}{after}"):
            low = middle
        else:
            high = middle
    return low


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a small JSON file via a temporary file and rename, to prevent partial reads."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(f"{json.dumps(document, indent=2)}\n".encode())
    if not fs.rename(temp_path, target_path):
        # Most file systems only support overwriting on rename through the FileContext API.
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, target_path, rename_options)


def write_json_array(spark: SparkSession, path: str, values: Iterable) -> None:
    """Write a single JSON array of any length in chunks."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    values, separator = iter(values), ""
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(b"[")
        while chunk := list(islice(values, _VALUES_PER_WRITE)):
            stream.write(f"{separator}{json.dumps(chunk)[1:-1]}".encode())
            separator = ",\n"
        stream.write(b"]\n")


def read_json(spark: SparkSession, path: str):
    """Read a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))
