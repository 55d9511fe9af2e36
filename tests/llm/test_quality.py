import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from faultsift.llm.quality import (
    drop_low_quality,
    fit_on_labels,
    fit_on_preferences,
    score_documents,
)
from faultsift.llm.queries import (
    read_corpus_table,
    held_out,
    fit_quality_ranker,
    quality_scores,
)
from faultsift.llm.text_signals import SIGNALS, compute_text_signals
from tests.helpers import collect_rows
from tests.llm.cases import (
    EDGE_CASE_DOCS,
    make_docs_df,
    generate_text,
    count_retained_docs,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def ranker(spark, corpus):
    return fit_quality_ranker(spark, corpus)


def test_text_signals_are_computed_independently_per_document():
    signals = compute_text_signals(
        pa.array(["go go", "Go go on!\ngo go on!", "", "on! on!"])
    )
    actual = dict(zip(SIGNALS, signals[1]))
    assert actual["upper_case"] == pytest.approx(1 / 19)
    assert actual["exclamations"] == pytest.approx(2 / 19)
    assert actual["word_length"] == pytest.approx(14 / 6)
    assert actual["stutters"] == pytest.approx(2 / 6)
    assert actual["repeated_lines"] == pytest.approx(1 / 2)
    assert [actual[f"repeated_{n}_grams"] for n in (1, 2, 5)] == pytest.approx(
        [4 / 6, 2 / 5, 0]
    )
    assert not signals[2].any()
    assert not compute_text_signals(pa.array([""])).any()


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = data_root / "sf0.1"
    rows = collect_rows(quality_scores(spark, str(data_dir)))
    assert len(rows) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1
        assert row["predicted"] == (row["score"] >= 0.3)
    label_rows = pq.read_table(data_dir / "labels.parquet").to_pylist()
    labels = {row["doc_id"]: row["quality"] for row in label_rows}
    confusion = Counter(
        (labels.get(r["doc_id"]), r["predicted"]) for r in rows if r["held_out"]
    )
    assert confusion[1, 1] > 99 * confusion[1, 0]
    assert confusion[0, 0] > 19 * confusion[0, 1]


def test_held_out_labels_do_not_leak_into_training(spark, corpus, ranker, tmp_path):
    flipped = when(held_out("doc_id"), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_corpus_table(spark, corpus, "labels").withColumn(
        "quality", flipped
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    assert np.array_equal(
        fit_quality_ranker(spark, str(tmp_path)).weights, ranker.weights
    )


def test_preference_model_ranks_documents_and_drops_bottom_fraction(spark):
    # Synthetic texts, each degraded with more symbols than the previous one.
    docs_df = make_docs_df(
        spark, [(i, generate_text(0, 30) + "#" * 10 * i) for i in range(20)]
    )
    pairs = [(i, j) for i in range(20) for j in range(i + 1, 20)] + [(None, 1), (77, 0)]
    model = fit_on_preferences(docs_df, table(spark, "winner long, loser long", pairs))
    rows = sorted(
        collect_rows(score_documents(docs_df, model, 0.25)),
        key=lambda row: -row["strength"],
    )
    assert [row["doc_id"] for row in rows] == list(range(20))
    assert [row["accepted"] for row in rows] == [True] * 15 + [False] * 5
    assert drop_low_quality(docs_df, model, 1.0).isEmpty()
    with pytest.raises(ValueError, match="needs a share"):
        score_documents(docs_df, model)


def test_retains_all_ties_at_quantile_threshold(spark, ranker):
    rows = [(i, "The same text.") for i in range(10)]
    assert count_retained_docs(
        drop_low_quality(make_docs_df(spark, rows), ranker, 0.9)
    ) == Counter(rows)


def test_scoring_and_filtering_agree_on_edge_cases(spark, ranker):
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS)
    scored_rows = collect_rows(score_documents(docs_df, ranker, 0.5))
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    )
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert 0 <= scores[4] == scores[5] <= 1
    retained_counts = count_retained_docs(drop_low_quality(docs_df, ranker, 0.5))
    assert Counter(doc_id for doc_id, _ in retained_counts.elements()) == Counter(
        row["doc_id"] for row in scored_rows if row["accepted"]
    )
    assert collect_rows(score_documents(docs_df.limit(0), ranker)) == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 0), (2, 1), (None, 0), (7, None), (8, 5)]]
)
def test_retains_all_documents_when_a_label_class_is_missing(spark, labels):
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS[:-1])
    neutral_model = fit_on_labels(docs_df, table(spark, LABELS_SCHEMA, labels))
    assert count_retained_docs(drop_low_quality(docs_df, neutral_model)) == Counter(
        EDGE_CASE_DOCS[:-1]
    )
