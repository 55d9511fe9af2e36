"""Find and remove benchmark passages using an FM-index of each training shard.

Each task splits its documents into shards, indexes the words of each shard, and searches the index
for all benchmark n-grams. The benchmark is broadcast, so the documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, octet_length

from faultsift.llm.arrays import (
    Words,
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    struct_array,
)
from faultsift.llm.fm_index import FMIndex
from faultsift.llm.frames import (
    make_temp_column_name,
    sanitize_text,
    flatten_struct,
    with_text_struct,
)
from faultsift.llm.spans import replace_spans
from faultsift.operators.ordered import assign_range_blocks, with_running_sums
from faultsift.session import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20

# Bytes of benchmark text to broadcast at a time.
BENCHMARK_BLOCK_BYTES = 8 << 20

# Words consist of digits, letters and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# End-of-document symbol in a shard's index. Word symbols start at the next value.
_END_SYMBOL = 1

_SPAN_TYPE = "struct<start: int, end: int, first_word: int, n_words: int>"
_MATCH_FIELDS = (
    f"n_words long, n_hit long, item_ids array<string>, spans array<{_SPAN_TYPE}>"
)


@dataclass(frozen=True)
class _Phrases:
    """The distinct n-grams of a block of benchmark items, as spans of dictionary-encoded words."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_ids: pa.ListArray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = Words.split(items["text"].combine_chunks(), _SEPARATORS)
        encoded = words.values.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        phrase_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        item_rows = lengths_to_segment_ids(phrase_counts)
        starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], phrase_counts)
        lengths = np.minimum(words.counts, window)[item_rows]
        # Deduplicate n-grams one word at a time: they share an id as long as their prefixes match.
        phrase_ids = np.zeros(len(starts), np.int64)
        for offset in range(window):
            next_word = np.where(
                offset < lengths, word_ids.take(starts + offset, mode="clip") + 1, 0
            )
            prefix_keys = phrase_ids * (len(encoded.dictionary) + 1) + next_word
            _, first_indices, phrase_ids = np.unique(
                prefix_keys, return_index=True, return_inverse=True
            )
        flat_item_ids = (
            items["item_id"].combine_chunks().take(item_rows[np.argsort(phrase_ids)])
        )
        item_ids = list_array(flat_item_ids, np.bincount(phrase_ids))
        return cls(
            encoded.dictionary,
            word_ids,
            starts[first_indices],
            lengths[first_indices],
            item_ids,
        )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each ``text`` with its overlap with the benchmark items (``item_id``, ``text``).

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. An item's
    phrases are all its n-grams of ``window`` words, or the whole item if it is shorter.

    Adds these columns, replacing any with the same names:

    - ``n_words``: the number of words in the text.
    - ``n_hit``: the number of words covered by any phrase match.
    - ``item_ids``: the ids of the matched items, as sorted strings.
    - ``spans``: the merged spans of matched words, each with ``start`` and ``end`` in code points,
      ``first_word`` and ``n_words``.

    Null and empty texts have no words in either input. Every row of ``docs`` is searched in full,
    regardless of its id. Items that share an id count as one; an item with a null id still matches
    but is omitted from ``item_ids``.

    A benchmark larger than ``block_bytes`` is searched block by block, with the same result.
    """
    match_col = make_temp_column_name(docs, "_found")
    annotated_docs = _with_passages(
        docs, match_col, benchmark, window, shard_bytes, block_bytes
    )
    return flatten_struct(annotated_docs, match_col)


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    marker: str = "[REMOVED]",
) -> DataFrame:
    """Replace each span found by ``find_benchmark_passages`` with ``marker``.

    The marker prevents the words around a removed passage from forming a new match. Documents whose
    words all match are dropped, and ``n_chars`` is updated for edited texts. Clean, empty and null
    texts and all other columns are unchanged.
    """
    match_col = make_temp_column_name(docs, "_found")
    annotated_docs = _with_passages(docs, match_col, benchmark, window)
    matches = col(match_col)
    annotated_docs = annotated_docs.filter(
        (matches["n_hit"] == 0) | (matches["n_hit"] < matches["n_words"])
    )
    return replace_spans(annotated_docs, matches["spans"], marker).drop(match_col)


def _with_passages(
    docs: DataFrame,
    match_col: str,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    if window < 1:
        raise ValueError("A window has at least one word")
    prev_matches = expr(
        f"CAST(struct(0, 0, array(), array()) AS struct<{_MATCH_FIELDS}>)"
    )
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_index:
            docs = materialize(docs)
            prev_matches = col(match_col)
        phrases = docs.sparkSession.sparkContext.broadcast(_Phrases.of(items, window))
        search = partial(_search, phrases)
        docs = with_text_struct(
            docs,
            match_col,
            search,
            _MATCH_FIELDS,
            sanitize_text("text"),
            prev_matches,
            run_bytes=shard_bytes,
        )
    return docs


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield one or more blocks of items, each exceeding ``block_bytes`` by at most its first item."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    sort_cols = ["item_id", "text"]
    items = materialize(
        with_running_sums(
            assign_range_blocks(items, sort_cols), [], sort_cols, {"end": item_bytes}
        )
    )
    for start in range(0, total_bytes, block_bytes):
        yield items.filter(col("end").between(start + 1, start + block_bytes)).toArrow()


def _search(
    shared: Broadcast, texts: pa.Array, earlier: pa.StructArray
) -> pa.StructArray:
    """Index one shard, find the broadcast phrases, and merge in matches from ``earlier`` blocks."""
    phrases: _Phrases = shared.value
    words = Words.split(texts, _SEPARATORS)
    encoded = words.values.dictionary_encode()
    word_offsets = lengths_to_offsets(words.counts)
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + _END_SYMBOL + 1, word_offsets[1:], _END_SYMBOL
        )
    )
    vocab_symbols = pc.add(
        pc.index_in(phrases.vocabulary, encoded.dictionary), _END_SYMBOL + 1
    ).fill_null(0)
    query_symbols = vocab_symbols.to_numpy()[phrases.words]
    phrase_ids, positions = index.find(query_symbols, phrases.starts, phrases.lengths)
    doc_starts = word_offsets + np.arange(len(word_offsets))
    match_rows = np.searchsorted(doc_starts, positions, "right") - 1

    prev_rows, prev_spans = _explode_lists(earlier.field("spans"))
    prev_positions = (
        word_offsets[prev_rows] + prev_rows + prev_spans.field("first_word").to_numpy()
    )
    span_starts, lengths = _merge_spans(
        np.concatenate((positions, prev_positions)),
        np.concatenate(
            (phrases.lengths[phrase_ids], prev_spans.field("n_words").to_numpy())
        ),
    )
    span_rows = np.searchsorted(doc_starts, span_starts, "right") - 1
    span_starts = span_starts - span_rows
    byte_offsets = np.stack(
        (words.starts[span_starts], words.ends[span_starts + lengths - 1])
    )
    char_starts, char_ends = words.code_points(span_rows, byte_offsets)
    first_words = span_starts - word_offsets[span_rows]
    spans = struct_array(
        start=char_starts, end=char_ends, first_word=first_words, n_words=lengths
    )
    return struct_array(
        n_words=words.counts,
        n_hit=np.bincount(span_rows, lengths, len(texts)).astype(np.int64),
        item_ids=_collect_item_ids(
            phrases, match_rows, phrase_ids, earlier.field("item_ids")
        ),
        spans=list_array(spans, np.bincount(span_rows, minlength=len(texts))),
    )


def _explode_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    return lengths_to_segment_ids(lists.value_lengths().to_numpy()), lists.flatten()


def _merge_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The end symbol prevents merging across documents."""
    if not len(starts):
        return starts, lengths
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    gaps = starts[1:] > ends[:-1]
    starts = starts[np.append(True, gaps)]
    ends = ends[np.append(gaps, True)]
    return starts, ends - starts


def _collect_item_ids(
    phrases: _Phrases, match_rows: np.ndarray, phrase_ids: np.ndarray, earlier: pa.Array
) -> pa.Array:
    """Return each text's sorted, distinct item ids from its matched phrases and ``earlier`` blocks."""
    phrase_ids, match_rows = np.divmod(
        np.unique(phrase_ids * len(earlier) + match_rows), len(earlier)
    )
    match_indices, item_ids = _explode_lists(phrases.item_ids.take(phrase_ids))
    prev_rows, prev_item_ids = _explode_lists(earlier)
    pairs = pa.table(
        {
            "row": np.concatenate((match_rows[match_indices], prev_rows)),
            "item": pa.concat_arrays([item_ids, prev_item_ids.cast(item_ids.type)]),
        }
    )
    pairs = pairs.drop_null().group_by(["row", "item"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("row", "ascending"), ("item", "ascending")])
    counts = np.bincount(pairs["row"].to_numpy(), minlength=len(earlier))
    return list_array(pairs["item"].combine_chunks(), counts)
