from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from faultsift.llm.decontamination import find_benchmark_passages
from faultsift.llm.queries import read_corpus_table
from faultsift.llm.secret_scan import find_secrets
from tests.helpers import collect_rows
from tests.llm.cases import EDGE_CASE_DOCS, make_docs_df, count_retained_docs
from tests.llm.test_packing import validate_and_group_sequences
from tests.llm.test_simhash import reference_dedup


def test_each_stage_transforms_previous_stage_output(
    spark, corpus, documents, tmp_path
):
    pieces = collect_rows(corpus_pipeline.run(spark, corpus, str(tmp_path)))
    stage_outputs = [
        pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for row in (row for rows in stage_outputs for row in rows):
        assert list(row) == list(documents[0]) and row["n_chars"] == len(row["text"])
    filtered, deduplicated, decontaminated, redacted = (
        {r["doc_id"]: r["text"] for r in rows} for rows in stage_outputs
    )

    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) > 0.97 * len(labels)
    assert deduplicated == {
        doc_id: filtered[doc_id]
        for *_, doc_id in reference_dedup(list(filtered.items()))
    }

    def find_contaminated_ids(stage):
        docs_df = spark.read.parquet(str(tmp_path / stage))
        result_df = find_benchmark_passages(
            docs_df, read_corpus_table(spark, corpus, "benchmark")
        )
        return {row["doc_id"] for row in collect_rows(result_df.filter("n_hit > 0"))}

    edited_ids = {
        doc_id
        for doc_id in deduplicated
        if decontaminated.get(doc_id) != deduplicated[doc_id]
    }
    assert edited_ids and edited_ids == find_contaminated_ids("near_duplicates")
    assert not find_contaminated_ids("decontamination")

    redacted_ids = {
        doc_id
        for doc_id in decontaminated
        if redacted[doc_id] != decontaminated[doc_id]
    }
    assert redacted_ids and redacted_ids == {
        doc_id for doc_id, text in decontaminated.items() if find_secrets(text)
    }
    assert not any(map(find_secrets, redacted.values()))
    validate_and_group_sequences(pieces, redacted.items(), 2048)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_and_empty_input(spark, corpus, name, rows):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_docs_df(spark, rows), corpus
    )
    if name == "packing":
        validate_and_group_sequences(collect_rows(result_df), rows, 2048)
    elif name in ("quality", "near_duplicates"):
        retained_counts = count_retained_docs(result_df)
        assert retained_counts <= Counter(rows) and bool(retained_counts) == bool(rows)
    else:
        assert count_retained_docs(result_df) == Counter(rows)
