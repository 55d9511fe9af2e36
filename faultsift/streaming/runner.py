"""Run streaming queries that write to tables with exactly-once semantics.

Late rows are never dropped, so no stream uses a watermark. Instead, time-keyed results are merged
into their table, and each batch reads only the time periods it affects. The state store is used
only for lookups by keys that have no time component, and it spills to disk.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from faultsift.operators.columns import union_by_name
from faultsift.session import cached, resolve_output_folder
from faultsift.sources.batch_table import BatchTable
from faultsift.sources.tables import Location, stream_table

# Applied to a stream unless the session sets them.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Target number of rows per shuffle partition in a micro-batch.
ROWS_PER_TASK = 500_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger mode and micro-batch size limit for a stream.

    By default, the stream processes the available files and stops. With ``live``, it polls at the
    job's interval until stopped. ``files_per_batch`` limits the files in each micro-batch.
    """

    live: bool = False
    files_per_batch: int | None = 10_000


AVAILABLE_NOW = TriggerConfig()


class StreamJob:
    """A streaming query whose checkpoint and tables are stored under ``out_dir/name``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        out_dir: str | None,
        pace: TriggerConfig,
        interval_s: int,
    ) -> None:
        self.spark = spark
        self.folder = f"{resolve_output_folder(spark, out_dir, 'stream')}/{name}"
        self.pace = pace
        self.interval_s = interval_s

    def read(self, data: Location, table_name: str) -> DataFrame:
        """Read an input table as a stream, using this job's limit on files per batch."""
        return stream_table(self.spark, data, table_name, self.pace.files_per_batch)

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        time_key: str | None = None,
        present_if: str = "true",
    ) -> BatchTable:
        """Return a table in the job's folder, versioned by the stream's batch ids."""
        return BatchTable(
            self.spark, f"{self.folder}/{name}", schema, keys, time_key, present_if
        )

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its id, resuming from the checkpoint."""
        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        if self.pace.live:
            writer = writer.trigger(processingTime=f"{self.interval_s} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        with _temporary_conf_defaults(self.spark, _STREAM_DEFAULTS):
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert(self, aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate into the ``current`` table."""
        current_table = self.table("current", aggregates.schema, keys)
        self.run(
            aggregates, lambda rows, batch_id: current_table.commit(batch_id, rows)
        )
        return current_table.read()


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, one struct column each, so they share a checkpoint and micro-batches."""
    return union_by_name(
        df.select(struct("*").alias(name)) for name, df in streams.items()
    )


def side(rows: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a micro-batch of ``union_streams`` output."""
    return rows.filter(col(name).isNotNull()).select(f"{name}.*")


@contextmanager
def sized_batch(rows: DataFrame) -> Iterator[None]:
    """Cache a micro-batch and temporarily scale up shuffle partitions to suit its row count.

    A stream otherwise keeps the partition count from its first run, regardless of backlog size.
    """
    conf = rows.sparkSession.conf
    original_partitions = int(conf.get(_SHUFFLE_PARTITIONS_KEY))
    with cached(rows):
        conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            max(original_partitions, math.ceil(rows.count() / ROWS_PER_TASK)),
        )
        try:
            yield
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a starting query inherits them."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
