import os
import shutil
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultsift.llm import tokens
from faultsift.llm.queries import token_file_index
from faultsift.llm.token_files import TokenFile, read_token_documents, write_token_files
from faultsift.llm.tokens import Encoder
from tests.helpers import collect_rows
from tests.llm.cases import (
    EDGE_CASE_DOCS,
    checksum,
    make_docs_df,
    library,
    generate_text,
    token_ids,
    row_counts,
)

EDGE_CASE_CHARS = [*"  \n\t\r'sSl.!<1é×\x00\x1c\x85\xa0\u2003\u3000\u0301中\U0001f600"]
EDGE_CASE_CHARS += ["'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


def encode_to_lists(encoder, texts):
    ids, lengths = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
    ]


@given(st.lists(TEXTS, min_size=1, max_size=6))
@settings(max_examples=400, deadline=None)
def test_word_cache_does_not_change_token_ids(encoder, texts):
    assert encode_to_lists(encoder, texts) == [token_ids(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 2000)
    for seed in range(8):
        assert encode_to_lists(encoder, [generate_text(seed, 50)]) == [
            token_ids(generate_text(seed, 50))
        ]


def test_supports_alternate_vocabulary_and_token_ids_above_uint16():
    vocab_file = "word_bpe_49k.json"
    text = "Hello,  WORLD!"
    encoder = Encoder(
        os.path.join(os.environ["TOKENIZER_DIR"], vocab_file), end_id=70_000
    )
    expected = library(vocab_file).encode(text, add_special_tokens=False).ids
    assert encode_to_lists(encoder, [text, ""]) == [[*expected, 70_000], [70_000]]


def test_sample_corpus_is_indexed_in_doc_id_order(spark, corpus, documents):
    sorted_docs = sorted((row["doc_id"], token_ids(row["text"])) for row in documents)
    offsets = accumulate((len(ids) for _, ids in sorted_docs), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(sorted_docs, offsets)
    ]
    assert row_counts(token_file_index(spark, corpus)) == Counter(expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_cases_round_trip_and_sequences_are_memory_mapped(
    spark, encoder, tmp_path
):
    output_dir = tmp_path / "token files"
    rows = EDGE_CASE_DOCS + [
        (doc_id, generate_text(doc_id, 60)) for doc_id in range(10, 70)
    ]
    manifest_df = write_token_files(
        make_docs_df(spark, rows), str(output_dir), encoder, 64, file_tokens=500
    )
    manifest = sorted(collect_rows(manifest_df), key=lambda entry: entry["first_token"])
    # Simulate an orphaned file left by a failed task attempt.
    shutil.copy(
        output_dir / manifest[0]["file"],
        output_dir / "tokens-00000000-000000-lost.arrow",
    )

    stored_rows = sorted(
        collect_rows(read_token_documents(spark, str(output_dir))),
        key=lambda row: row["start"],
    )
    token_lists = [np.frombuffer(row["ids"], "<u4").tolist() for row in stored_rows]
    doc_ids = [row["doc_id"] for row in stored_rows]
    expected = Counter((doc_id, tuple(token_ids(text))) for doc_id, text in rows)
    assert Counter(zip(doc_ids, map(tuple, token_lists))) == expected
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row["start"] for row in stored_rows] == list(
        accumulate(map(len, token_lists[:-1]), initial=0)
    )

    token_stream, sequence_count = [], 0
    for entry in manifest:
        assert (entry["first_token"], entry["first_sequence"]) == (
            len(token_stream),
            sequence_count,
        )
        with TokenFile(str(output_dir / entry["file"])) as token_file:
            allocated_before = pa.total_allocated_bytes()
            last_sequence, _ = token_file[-1]
            assert (
                pa.total_allocated_bytes() <= allocated_before
                and not last_sequence.flags.owndata
            )
            for ids, mask in token_file:
                assert len(ids) == len(mask) == 64
                token_stream += ids[np.asarray(mask)].tolist()
            sequence_count += len(token_file)
    assert len(manifest) > 8
    assert token_stream == [token for ids in token_lists for token in ids]


def test_handles_empty_input_and_rejects_overwrite(spark, encoder, tmp_path):
    assert (
        collect_rows(write_token_files(make_docs_df(spark, []), str(tmp_path), encoder))
        == []
    )
    assert collect_rows(read_token_documents(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(make_docs_df(spark, []), str(tmp_path), encoder)
