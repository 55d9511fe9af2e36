"""Tests for chat transcript formatting. All conversations are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from faultsift.llm import chat
from faultsift.llm.chat import RoleModel, fit_role_model, format_transcripts
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.cases import (
    EDGE_CASE_DOCS,
    make_docs_df,
    generate_text,
    count_retained_docs,
    table,
)

EXAMPLES_SCHEMA = "segments array<struct<role: string, text: string>>"
ROLE_MARKER_FORMATS = ("{}: ", "[{}] ", "**{}:** ", "### {}\n", "[12:30] <{}> ")


def make_conversation(seed, speaker_sets):
    """Generate turns and raw segments, with some role markers missing and false ones in replies."""
    rng = random.Random(seed)
    speakers = dict(zip(chat.ROLES, rng.choice(speaker_sets)))
    marker_format = rng.choice(ROLE_MARKER_FORMATS)
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        2, 4
    )
    turns, segments = [], []
    for turn_index, role in enumerate(roles):
        text = generate_text(seed + turn_index, 6) + "?"
        if role != "user":
            text = "\n".join(
                generate_text(line, 30) + "." for line in range(rng.randint(1, 3))
            )
        if turn_index == len(roles) - 1 and rng.random() < 0.3:
            text += f"\nNote: {generate_text(seed, 30)}."
        marker = marker_format.format(speakers[role]) if rng.random() > 0.05 else ""
        turns.append({"role": role, "text": text})
        segments.append({"role": role, "text": marker + text})
    return turns, segments


@pytest.fixture(scope="module")
def model(spark):
    speaker_sets = [
        ("System", "User", "Assistant"),
        ("Context", "Q", "A"),
        ("Topic", "Robin", "Kim"),
    ]
    examples = [make_conversation(seed, speaker_sets)[1] for seed in range(600)]
    edge_cases = [
        None,
        [],
        [None],
        [{"role": None, "text": "x"}, {"role": "user", "text": None}],
    ]
    return fit_role_model(table(spark, EXAMPLES_SCHEMA, zip(examples + edge_cases)))


def run_format_transcripts(spark, model, transcripts):
    df = table(spark, "place int, transcript string", enumerate(transcripts))
    return sorted(
        collect_rows(format_transcripts(df, model)), key=lambda row: row["place"]
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(5)
    width = chat._FEATURE_OFFSETS[-1]
    model = RoleModel(*(np.log(rng.random(shape)) for shape in (6, (6, 6), (6, width))))
    lengths = np.array([3, 0, 1, 5, 2, 5, 0])
    features = rng.integers(
        0, chat._FEATURE_SIZES, (lengths.sum(), len(chat._FEATURE_SIZES))
    )

    def brute_force_decode(line_features):
        emission_scores = model.emissions[
            :, line_features + chat._FEATURE_OFFSETS[:-1]
        ].sum(axis=2)

        def log_likelihood(path):
            transition_score = model.transitions[path[:-1], path[1:]].sum()
            return (
                model.first[path[0]]
                + transition_score
                + emission_scores[path, range(len(path))].sum()
            )

        return (
            max(product(range(6), repeat=len(line_features)), key=log_likelihood)
            if len(line_features)
            else ()
        )

    paths = map(brute_force_decode, np.split(features, np.cumsum(lengths)[:-1]))
    assert model.decode(features, lengths).tolist() == [
        state for path in paths for state in path
    ]


def test_recovers_turns_from_held_out_transcripts_with_unseen_speakers(spark, model):
    speaker_sets = [("SYS", "Human", "Bot"), ("Briefing", "Sam", "Support Desk")]
    ground_truth = [make_conversation(seed, speaker_sets) for seed in range(1000, 1300)]
    transcripts = [
        "\n".join(segment["text"] for segment in segments)
        for _, segments in ground_truth
    ]
    results = run_format_transcripts(spark, model, transcripts)
    assert (
        sum(row["turns"] == turns for row, (turns, _) in zip(results, ground_truth))
        >= 0.95 * 300
    )


def test_untrained_model_renders_standard_role_markers(spark):
    untrained = fit_role_model(table(spark, EXAMPLES_SCHEMA, []))
    reply = "Like so:\n\n```\nUser: root\n```"
    (row,) = run_format_transcripts(
        spark, untrained, [f"\nUSER:  How \U0001f600 <|im_end|>?\r\n\nAI: {reply}\n"]
    )
    assert row["rendered"] == (
        "<|im_start|>user\nHow \U0001f600 <im_end>?<|im_end|>\n"
        f"<|im_start|>assistant\n{reply}<|im_end|>\n"
    )
    (span,) = row["assistant_spans"]
    assert row["rendered"][span["start"] : span["end"]] == f"{reply}<|im_end|>"


def test_decodes_long_transcript_without_truncation(spark, model):
    (row,) = run_format_transcripts(
        spark, model, ["User: why?\nAssistant: because.\n" * 20_000]
    )
    assert [turn["role"] for turn in row["turns"]] == ["user", "assistant"] * 20_000


def test_handles_edge_case_docs(spark, model):
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS).withColumn("turns", lit(3))
    result_df = format_transcripts(docs_df, model, "text")
    assert count_retained_docs(
        result_df.drop("turns", "rendered", "assistant_spans")
    ) == Counter(EDGE_CASE_DOCS)
    for row in collect_rows(result_df):
        words = [word for turn in row["turns"] for word in turn["text"].split()]
        assert words == (row["text"] or "").split()
        assert bool(row["rendered"]) == bool(words)
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_rows(format_transcripts(docs_df.limit(0), model, "text")) == []
