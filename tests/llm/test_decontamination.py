import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from faultsift.llm.decontamination import (
    find_benchmark_passages,
    remove_benchmark_passages,
)
from faultsift.llm.fm_index import FMIndex, build_suffix_array
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.cases import (
    EDGE_CASE_DOCS,
    ascii_lower,
    make_docs_df,
    generate_text,
    count_retained_docs,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SYMBOLS = st.sampled_from([1, 1, 1, 2, 3, 2**21])


def reference_search(text, items, window):
    """Return the word count, matched word positions and matched item ids, using brute force."""
    words = WORD_PATTERN.findall(ascii_lower(text))
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall(ascii_lower(item_text))
        size = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for pos in range(len(words) - size + 1):
            if tuple(words[pos : pos + size]) in ngrams:
                hit_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def assert_matches_reference(rows, items, window):
    for row in rows:
        n_words, hit_positions, item_ids = reference_search(row["text"], items, window)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        words = list(WORD_PATTERN.finditer(ascii_lower(row["text"])))
        span_starts = [pos for pos in hit_positions if pos - 1 not in hit_positions]
        span_ends = [pos for pos in hit_positions if pos + 1 not in hit_positions]
        assert [tuple(span.values()) for span in row["spans"]] == [
            (words[first].start(), words[last].end(), first, last - first + 1)
            for first, last in zip(span_starts, span_ends)
        ]


@given(st.lists(SYMBOLS, max_size=150))
@settings(deadline=None)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(
    st.lists(SYMBOLS, max_size=40),
    st.lists(st.lists(SYMBOLS | st.integers(0, 9), min_size=1, max_size=4), max_size=8),
)
@settings(deadline=None)
def test_fm_index_finds_every_occurrence(symbols, phrases):
    text = symbols * 4
    lengths = np.array([len(phrase) for phrase in phrases], int)
    flat_phrases = np.array([symbol for phrase in phrases for symbol in phrase], int)
    matches = FMIndex(np.array(text, int)).find(
        flat_phrases, np.cumsum(lengths) - lengths, lengths
    )
    assert sorted(zip(*matches)) == [
        (phrase_index, pos)
        for phrase_index, phrase in enumerate(phrases)
        for pos in range(len(text))
        if text[pos : pos + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(4)

    def make_text(num_words):
        words = rng.choices(
            ["a", "A", "b", "é", "É", "7", "\U0001f600", "c\xa0d"], k=num_words
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(i % 12, make_text(rng.randint(2, 9))) for i in range(15)]
    items += [
        (None, make_text(3)),
        (20, None),
        (21, "..."),
        (22, items[0][1]),
        items[1],
    ]
    docs_df = make_docs_df(
        spark, [(doc_id, make_text(rng.randint(0, 50))) for doc_id in range(150)]
    )
    rows = collect_rows(
        find_benchmark_passages(docs_df, table(spark, ITEMS_SCHEMA, items), 4, **sizes)
    )
    assert len(rows) == 150
    assert_matches_reference(rows, items, 4)


def test_searches_edge_case_docs_without_truncation_or_shuffle(spark):
    items = [(9, EDGE_CASE_DOCS[-1][1][-200:]), (10, generate_text(1, 14)), (11, "one")]
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS).withColumn("spans", lit(0))
    result_df = find_benchmark_passages(docs_df, table(spark, ITEMS_SCHEMA, items))
    assert_matches_reference(collect_rows(result_df), items, 10)
    assert count_retained_docs(
        result_df.drop("n_words", "n_hit", "item_ids", "spans")
    ) == Counter(EDGE_CASE_DOCS)
    assert "Exchange" not in get_physical_plan(result_df)


def test_removes_only_benchmark_passages(spark):
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, "a b c d")])
    clean_docs = [(1, "Only: a, b"), (2, "c d"), (3, ""), (None, None)]
    docs_df = make_docs_df(
        spark, [*clean_docs, (4, "É: A-b c d. Then a a b c b c!"), (5, "(a b c)")]
    )
    edited_doc = (4, "É: [REMOVED]. Then a [REMOVED] b c!")
    assert count_retained_docs(
        remove_benchmark_passages(docs_df, benchmark_df, 3)
    ) == Counter([*clean_docs, edited_doc])


def test_handles_empty_tables(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS[:-1])
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, "one")])
    assert count_retained_docs(
        remove_benchmark_passages(docs_df, benchmark_df.limit(0))
    ) == Counter(EDGE_CASE_DOCS[:-1])
    assert collect_rows(find_benchmark_passages(docs_df.limit(0), benchmark_df)) == []
