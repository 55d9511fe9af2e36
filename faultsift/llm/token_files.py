"""Store token ids as fixed-length sequences in Arrow files that a trainer can memory-map.

Files use the Arrow IPC file format, whose footer allows random access. Each row is one sequence:
``input_ids`` and ``attention_mask`` are fixed-size lists, while ``document_ends`` and ``doc_ids``
hold the end offsets and ids of the documents that end in it. Documents can span sequences, and
only the last sequence of a file is padded.

The Parquet table ``manifest`` lists a folder's files in order. Each task attempt uses unique file
names and the manifest is written last, so orphaned files from failed attempts are never read.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)

from faultsift.llm.arrays import binary_array, list_array, iter_text_slices
from faultsift.llm.frames import configure_arrow_batch_size, sanitize_text
from faultsift.llm.tokens import ENCODE_BYTES, Encoder
from faultsift.operators.batches import map_batches
from faultsift.session import materialize
from faultsift.sources import files

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
FILE_TOKENS = 1 << 28

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(("n_documents", "n_sequences", "n_tokens"), pa.int64()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class TokenFile:
    """Random-access reader for the sequences of one token file. Use it as a context manager."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _locate(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        last_index = self._reader.num_record_batches - 1
        self._batch_rows = len(self._reader.get_batch(0))
        self._rows = last_index * self._batch_rows + len(
            self._reader.get_batch(last_index)
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask, as zero-copy views for local files."""
        batch_index, row = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over all record batches in order."""
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, write the ids in ascending ``doc_id`` order and return the manifest.

    The manifest has one row per ``file``, with ``n_documents``, ``n_sequences``, ``n_tokens`` and
    the global offsets ``first_sequence`` and ``first_token``. ``folder`` must be accessible to all
    executors and must not already contain a manifest. Texts are shuffled once, and each task
    streams its partition to files, rolling over to a new one soon after ``file_tokens`` tokens.

    A null or empty text produces only the end id, and a long one spans sequences. Duplicate rows
    are all written. Rows with the same id are ordered by text hash, and null ids sort last. Other
    columns are ignored. Empty input produces an empty manifest and no token files.
    """
    spark = docs.sparkSession
    if sequence_length < 1:
        raise ValueError("A sequence holds at least one token")
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files; it is left alone.")
    configure_arrow_batch_size(spark)
    df = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    # The source partition id only distinguishes identical rows, so they can be split across tasks.
    df = df.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    sort_keys = (asc_nulls_last("doc_id"), "tie", "origin")
    sorted_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write = partial(
        _write_partition,
        folder=files.qualify_path(spark, folder),
        encoder=spark.sparkContext.broadcast(encoder),
        length=sequence_length,
        file_tokens=file_tokens,
    )
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {
        f"first_{unit}": coalesce(F.sum(f"n_{unit}s").over(preceding_files), lit(0))
        for unit in ("sequence", "token")
    }
    file_stats_df = materialize(map_batches(sorted_df, write, _MANIFEST_SCHEMA))
    file_stats_df.withColumns(offset_cols).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from a folder of token files, using one task per file.

    Each row has the ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and the token
    ``ids`` as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    folder_uri = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{folder_uri}/{entry['file']}") as file:
                yield from _iter_document_batches(file, entry["first_token"])

    return map_batches(
        manifest.repartition(max(1, manifest.count())), read_partition, _DOCUMENT_SCHEMA
    )


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class _SequenceWriter:
    """Packs a stream of documents into record batches of ``BATCH_SEQUENCES`` sequences."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: np.dtype) -> None:
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "document_ends": pa.list_(pa.int32()),
                "doc_ids": pa.list_(pa.int64()),
            }
        )
        self._file = pa.ipc.new_file(sink, self._schema)
        self._length = length
        self._ids = np.empty(0, id_type)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.counts = {"n_documents": 0, "n_sequences": 0, "n_tokens": 0}

    def add(self, doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray) -> None:
        self._ends = np.concatenate(
            (self._ends, len(self._ids) + np.cumsum(token_counts))
        )
        self._ids = np.concatenate((self._ids, ids))
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        while len(self._ids) >= BATCH_SEQUENCES * self._length:
            self._write(BATCH_SEQUENCES * self._length)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._file.close()

    def _write(self, n_tokens: int) -> None:
        padded = np.pad(self._ids[:n_tokens], (0, -n_tokens % self._length))
        n_completed_docs = int(np.searchsorted(self._ends, n_tokens, "right"))
        rows, last_positions = np.divmod(
            self._ends[:n_completed_docs] - 1, self._length
        )
        docs_per_row = np.bincount(rows, minlength=len(padded) // self._length)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < n_tokens, self._length
            ),
            list_array(pa.array(last_positions + 1, pa.int32()), docs_per_row),
            list_array(self._doc_ids[:n_completed_docs], docs_per_row),
        ]
        self._file.write_batch(pa.record_batch(columns, self._schema))
        self._ids, self._ends = (
            self._ids[n_tokens:],
            self._ends[n_completed_docs:] - n_tokens,
        )
        self._doc_ids = self._doc_ids[n_completed_docs:]
        self.counts["n_documents"] += n_completed_docs
        self.counts["n_sequences"] += len(docs_per_row)
        self.counts["n_tokens"] += n_tokens


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Broadcast,
    length: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    encoded_chunks = (
        (batch["doc_id"][row_slice], *encoder.value.encode(batch["text"][row_slice]))
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], min(ENCODE_BYTES, file_tokens))
    )
    filesystem, path = _locate(folder)
    for file_index, first_chunk in enumerate(encoded_chunks):
        filename = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.arrow"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{filename}") as sink:
            writer = _SequenceWriter(sink, length, encoder.value.id_type)
            for chunk in chain([first_chunk], encoded_chunks):
                writer.add(*chunk)
                if writer.counts["n_tokens"] >= file_tokens:
                    break
            writer.close()
        yield pa.RecordBatch.from_pylist([{"file": filename, **writer.counts}])


def _iter_document_batches(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
    pending_ids = np.empty(0, "<u4")
    for batch in file.batches():
        doc_ends = batch["document_ends"]
        length = batch["input_ids"].type.list_size
        ends = (
            doc_ends.value_parent_indices().to_numpy() * length
            + doc_ends.flatten().to_numpy()
        )
        offsets = np.concatenate(([0], len(pending_ids) + ends))
        ids = np.concatenate((pending_ids, batch["input_ids"].flatten().to_numpy()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(ids, offsets),
            }
        )
        start = start + offsets[-1]
        pending_ids = ids[offsets[-1] :]
