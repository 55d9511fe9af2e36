from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultsift.llm.packing import assemble_sequences, pack_documents, plan_bins
from faultsift.llm.queries import packing_layout
from tests.helpers import collect_rows
from tests.llm.cases import EDGE_CASE_DOCS, checksum, make_docs_df, token_ids

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def reference_chunking(rows, capacity):
    for doc_id, text in rows:
        ids = token_ids(text)
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, checksum(ids[start:end])


def validate_and_group_sequences(pieces, rows, capacity):
    """Assert that every document is packed, and return each sequence's pieces in offset order."""
    piece_counts = Counter(
        tuple(piece[name] for name in PIECE_COLUMNS) for piece in pieces
    )
    assert piece_counts == Counter(reference_chunking(rows, capacity))
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, size = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [piece["offset"] for piece in sequence_pieces] == offsets
        assert size <= capacity
    return sequences


@given(st.lists(st.integers(1, 30), max_size=25))
@settings(deadline=None)
def test_each_bin_is_maximally_filled_from_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in plan_bins(Counter(lengths), 30):
        for _ in range(num_bins):
            subset_sums = {0}
            for length in remaining.elements():
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert pattern <= remaining and sum(pattern.elements()) == max(subset_sums)
            remaining -= pattern
    assert not remaining


def test_uses_fewer_bins_than_first_fit_decreasing():
    assert list(plan_bins({3: 2, 2: 4}, 7)) == [({3: 1, 2: 2}, 2)]


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    plan = list(plan_bins(histogram, 512))
    assert len(plan) < 3 * 512
    assert sum(num_bins * pattern.total() for pattern, num_bins in plan) == sum(
        histogram.values()
    )


def test_packing_is_near_optimal_on_sample_data(spark, corpus, documents):
    pieces = collect_rows(packing_layout(spark, corpus))
    sequences = validate_and_group_sequences(
        pieces, [(row["doc_id"], row["text"]) for row in documents], 2048
    )
    assert len(sequences) <= sum(piece["length"] for piece in pieces) / 2048 + 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_packs_and_assembles_edge_case_docs(spark, encoder):
    boundary_docs = [(size, " a" * (size - 1)) for size in (499, 500, 501, 1000)]
    rows = EDGE_CASE_DOCS + boundary_docs + [(3, "same")] * 400
    packed_df = pack_documents(make_docs_df(spark, rows), encoder, 500)
    sequences = validate_and_group_sequences(collect_rows(packed_df), rows, 500)

    assembled = collect_rows(assemble_sequences(packed_df, encoder))
    assert len(assembled) == len(sequences)
    for row in assembled:
        sequence_pieces = sequences[row["sequence_id"]]
        assert row["doc_ids"] == [piece["doc_id"] for piece in sequence_pieces]
        assert len(row["input_ids"]) == sum(row["lengths"])
        for piece in sequence_pieces:
            ids = row["input_ids"][piece["offset"] :][: piece["length"]]
            assert checksum(ids) == piece["ids_crc32"]


def test_handles_empty_input(spark, encoder):
    assert collect_rows(pack_documents(make_docs_df(spark, []), encoder)) == []
