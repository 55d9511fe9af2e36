"""Helpers for building small input tables and comparing results."""

import csv
import io
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from faultsift.duckdb_sql import duckdb_sql
from faultsift.schemas import TABLE_SCHEMAS
from faultsift.sources import files


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table. Missing values are null; arrival order defaults to list order."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    numbered_rows = [
        {"ingest_seq": seq, "line_seq": seq, **row} for seq, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build an input table as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> Path:
    """Write input tables to a folder as Parquet, and return the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return folder


def write_csv_file(
    path: Path, columns: Sequence[str], rows: Iterable[Mapping], line_end: str = "\r\n"
) -> None:
    """Write the given columns to a CSV file with a header, overwriting any existing file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        writer = csv.DictWriter(
            csv_file, columns, extrasaction="ignore", lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(rows)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def run_reference_sql(folder: Path, name: str) -> list[dict]:
    """Run the named reference query in DuckDB against the tables in a folder."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(duckdb_sql(name)).to_arrow_table().to_pylist()


def drop_columns(rows: Iterable[Mapping], *columns: str) -> list[dict]:
    """Return the rows without the given columns."""
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, tolerating only floating-point summation error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        mismatches = {
            name: value
            for name, value in actual_row.items()
            if not _values_equal(value, expected_row[name])
        }
        assert not mismatches, f"got {mismatches} in place of {expected_row}"


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _row_sort_key(row: Mapping) -> tuple:
    values = [_strip_timezone(row[name]) for name in sorted(row)]
    exact = ["" if isinstance(value, float) else repr(value) for value in values]
    floats = [
        value for value in values if isinstance(value, float) and not math.isnan(value)
    ]
    return exact, [round(value, 7) for value in floats]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and _strip_timezone(
        actual
    ) == _strip_timezone(expected)


class SimulatedCrash(Exception):
    """Raised to simulate a job failing partway through."""


@contextmanager
def stopping_at(marker: str) -> Iterator[None]:
    """Inject and expect a crash just before a write whose path and content match ``marker``."""

    def inject_crash(write: Callable) -> Callable:
        def crash_or_write(spark: SparkSession, *args) -> None:
            if re.search(marker, " ".join(map(str, args))):
                raise SimulatedCrash(f"stopped before {args}")
            write(spark, *args)

        return crash_or_write

    writers = {
        name: inject_crash(getattr(files, name)) for name in ("touch", "write_json")
    }
    with patch.multiple(files, **writers), pytest.raises(
        Exception, match="stopped before"
    ):
        yield


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under a folder."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the CSV part files under a folder in path order. Each file must have a header."""
    rows = []
    for part in sorted(folder.rglob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_stratified(episodes: list[dict]) -> None:
    """Assert that the test split holds 20% of the episodes, rounded up, stratified by label."""
    label_counts = Counter(row["failure_mode"] for row in episodes)
    test_counts = Counter(
        row["failure_mode"] for row in episodes if row["split"] == "test"
    )
    test_size = math.ceil(len(episodes) / 5)
    assert test_counts.total() == test_size
    for label, count in label_counts.items():
        assert abs(test_counts[label] - count * test_size / len(episodes)) < 1
