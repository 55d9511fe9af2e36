"""Edge-case test data and simple reference implementations of the operators."""

import os
import random
import re
import struct
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from faultsift.session import create_local_dataframe
from tests.helpers import collect_rows

# Names that the operators use for intermediate or output columns, and two that need quoting.
CONFLICTING_COLUMNS = (
    *("_results", "_found", "_identity", "_rank", "_strength", "_winner", "_block"),
    *(
        "fingerprint",
        "root",
        "node",
        "strength",
        "score",
        "length",
        "row",
        "rank",
        "ids",
        "tie",
    ),
    *("vector", "block", "links", "pos", "col", "a.b", "odd `name`"),
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from a DDL schema and literal rows."""
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def make_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, with ``CONFLICTING_COLUMNS`` added."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def count_retained_docs(df: DataFrame) -> Counter:
    """Assert that ``df`` has just the ``make_docs_df`` columns, intact; count (id, text) pairs."""
    rows = collect_rows(df)
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return Counter((row["doc_id"], row["text"]) for row in rows)


def row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(tuple(row.values()) for row in collect_rows(df))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    rows = collect_rows(df.withColumn("task", spark_partition_id()))
    partition_sizes = Counter(row["task"] for row in rows)
    return max(partition_sizes.values()) / partition_sizes.total()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text from a seed."""
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "ré", "tu", "sen", "dar", "ü", "vi", "on")
    sizes = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(syllables, k=size)) for size in sizes)


EDGE_CASE_DOCS = [
    (1, generate_text(1, 80)),
    (1, generate_text(1, 80)),
    (1, generate_text(2, 40)),
    (2, generate_text(1, 80)),
    (None, generate_text(3, 30)),
    (None, generate_text(3, 30)),
    (None, generate_text(2, 40)),
    (None, None),
    (4, None),
    (5, ""),
    (6, " \t\n"),
    (7, "One"),
    (8, "oNE\x0btwo"),
    (9, "ÉTÉ\u00a0été \U0001f600 \x00 it's  <|endoftext|> !\n\n x"),
    (-(2**63), generate_text(4, 20)),
    (2**62, generate_text(5, 400_000)),
]


def ascii_lower(text: str | None) -> str:
    """Lowercase only ASCII letters, treating null as an empty string."""
    return (text or "").encode().lower().decode()


@cache
def library(name: str = "byte_bpe_50k.json") -> Tokenizer:
    """Load the reference tokenizer from ``TOKENIZER_DIR``."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def token_ids(text: str | None) -> list[int]:
    """Encode a document with the reference tokenizer and append the end-of-text id."""
    return [*library().encode(text or "", add_special_tokens=False).ids, 0]


def checksum(ids: Sequence[int]) -> int:
    """Return the CRC-32 of the ids packed as little-endian 32-bit integers."""
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@cache
def fingerprint(text: str | None) -> int:
    """Return the unsigned SimHash of a text's three-word shingles."""
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups_of(
    num_nodes: int, neighbours: Callable[[int], Iterable[int]]
) -> list[list[int]]:
    """Return each node's connected component, using breadth-first search."""
    components: list = [None] * num_nodes
    for start in range(num_nodes):
        if components[start] is None:
            components[start] = members = [start]
            for member in members:
                for neighbour in neighbours(member):
                    if components[neighbour] is None:
                        components[neighbour] = members
                        members.append(neighbour)
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null id, or None if there is none."""
    return min((value for value in ids if value is not None), default=None)
