"""Spark session helpers and the shared folder for intermediate job results."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultsift.sources import files

Result = TypeVar("Result")

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs generate more classes than the default limit of 100, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_LIBRARY_ARCHIVE = "faultsift-modules.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()


def build_session(
    app_name: str = "faultsift",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a UTC session. Configure resources via ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="faultsift-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return ``out_dir`` if set, otherwise a unique path for this run under the shared folder."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/faultsift/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, fixing the partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even if it is not installed on executors."""
    sc = spark.sparkContext
    with _SHIP_LIBRARY_LOCK:
        if not any(path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles):
            path = f"{resolve_output_folder(spark, None, 'library')}/{_LIBRARY_ARCHIVE}"
            files.write_bytes(spark, path, _zip_modules())
            sc.addPyFile(files.qualify_path(spark, path))


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without Python workers."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
