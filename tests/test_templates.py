"""Test template mining and matching against sequential references using synthetic messages."""

import json
import random
import re
from itertools import combinations
from unittest.mock import patch

import pytest

from faultsift.plans import templates as jobs
from faultsift.plans.logs import episode_split
from faultsift.schemas import LOG_COLUMNS
from faultsift.settings import DIGIT_MASKS, Settings
from faultsift.templates import clustering, matching
from faultsift.templates.clustering import merge_similar, train_templates
from faultsift.templates.matching import TemplateMatcher
from faultsift.templates.store import TemplateModel, TemplateStore, load_matcher
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    make_dataframe,
    get_physical_plan,
    collect_rows,
    run_reference_sql,
    stopping_at,
    drop_columns,
    write_csv_file,
    write_tables,
)

NO_LIMIT = Settings(max_templates=10**6)


def token_similarity(left, right):
    return sum(a == b != "<*>" for a, b in zip(left, right)) / len(left)


def get_group_key(tokens):
    return len(tokens), "0" if set(tokens[0]) & set("0123456789") else tokens[0]


def reference_merge(messages, limit=1024, similarity=0.4):
    seqs_by_tokens = {}
    for seq, message in messages:
        seqs_by_tokens.setdefault(tuple(message.split()), []).append(seq)
    clusters = []
    for tokens, seqs in sorted(seqs_by_tokens.items(), key=lambda item: min(item[1])):
        candidates = [
            cluster
            for cluster in clusters
            if cluster["group"] == get_group_key(tokens)
            and token_similarity(cluster["words"], tokens) >= similarity
        ]
        if candidates:
            best = max(
                candidates,
                key=lambda c: (
                    token_similarity(c["words"], tokens),
                    c["words"].count("<*>"),
                ),
            )
            best["words"] = [
                a if a == b else "<*>" for a, b in zip(best["words"], tokens)
            ]
            best["members"].append(seqs)
        else:
            clusters.append(
                {"group": get_group_key(tokens), "words": tokens, "members": [seqs]}
            )
    rows = [
        {
            "first_ingest_seq": min(cluster["members"][0]),
            "template": " ".join(cluster["words"]),
            "distinct_messages": len(cluster["members"]),
            "size": sum(map(len, cluster["members"])),
        }
        for cluster in clusters
    ]
    return sorted(rows, key=lambda row: (-row["size"], row["first_ingest_seq"]))[:limit]


def make_log_lines(spark, messages):
    return make_dataframe(
        spark, "log_lines", [{"log_message": message} for message in messages]
    )


@pytest.mark.parametrize(
    "tasks",
    [
        {},
        {"slice_messages": 60, "first_movers": 4},
        {"slice_messages": 7, "first_movers": 30},
    ],
    ids=["whole groups", "few movers", "many slices"],
)
def test_sliced_merge_matches_sequential_merge(spark, tasks):
    rng = random.Random(3)
    vocabulary = [*"abcdefghijklm", "<*>"]
    messages = [
        " ".join(
            [rng.choice(["get", "get", "v1", "v2"]), *rng.choices(vocabulary, k=length)]
        )
        for length in rng.choices([0, 2, 4, 5], [1, 10, 10, 20], k=700)
    ]
    messages += [f"{i}a {i}b {rng.randrange(40)}c" for i in range(90)]
    messages += [f"{rng.randrange(150)}a {rng.randrange(9)}b ok" for _ in range(90)]
    messages += ["alone in its group", "get  a\tb", "<*> <*> <*> <*> <*> <*> x"] * 2
    expected = reference_merge(enumerate(messages, 1))
    assert len(expected) > 60
    merged = merge_similar(make_log_lines(spark, messages), **tasks)
    assert_same_rows(collect_rows(merged.templates), expected)


def test_merge_avoids_pairwise_comparison_of_high_cardinality_ids(spark):
    ids_df = spark.range(60_000).selectExpr(
        "id AS ingest_seq", "md5(string(id % 59999)) AS word"
    )
    lines_df = ids_df.selectExpr(
        "ingest_seq", "concat('0', word, ' ', word, ' ok') AS log_message"
    )
    with patch.object(clustering, "_replay", wraps=clustering._replay) as replay_spy:
        merged_df = merge_similar(lines_df, NO_LIMIT, slice_messages=20_000).templates
    assert dict(merged_df.groupBy("size").count().collect()) == {1: 59_998, 2: 1}
    assert replay_spy.call_count == 2


def test_merge_keeps_largest_templates_and_reports_dropped_counts(spark, caplog):
    result = merge_similar(
        make_log_lines(spark, [*"aabbcccd"]), Settings(max_templates=2)
    )
    assert [row.template for row in result.templates.collect()] == ["c", "a"]
    assert result[1:] == (2, 2, 3)
    assert "drops 2 templates of 3 lines" in caplog.text


def assert_valid_clustering(template_rows, messages, needed):
    """Assert that every message matches a template and that templates are sufficiently distinct.

    Each template must have at least `needed` literal tokens, and no two templates may share
    that many at the same positions.
    """
    assert sum(row["trained_lines"] for row in template_rows) == len(messages)
    literals_by_subset = {}
    for row in template_rows:
        literals = [
            token for token in enumerate(row["template"].split()) if token[1] != "<*>"
        ]
        assert len(literals) >= needed
        for subset in combinations(literals, needed):
            assert subset not in literals_by_subset
            literals_by_subset[subset] = set(literals)
    for message in messages:
        indexed_tokens = list(enumerate(message.split()))
        candidates = filter(
            None, map(literals_by_subset.get, combinations(indexed_tokens, needed))
        )
        assert any(literals <= set(indexed_tokens) for literals in candidates)


@pytest.mark.parametrize(
    ("count", "vocabulary", "slice_messages"),
    [(100_000, 30, 20_000), (600, 25, 100)],
    ids=["templates fit a slice", "templates outgrow a slice"],
)
def test_training_merges_slices_of_large_group(
    spark, count, vocabulary, slice_messages
):
    rng = random.Random(4)
    tokens = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(vocabulary)]
    messages = [" ".join(["login", *rng.choices(tokens, k=5)]) for _ in range(count)]
    with patch.object(clustering, "_replay", wraps=clustering._replay) as replay_spy:
        model_df = train_templates(
            make_log_lines(spark, messages), NO_LIMIT, slice_messages
        ).templates
    assert_valid_clustering(collect_rows(model_df), messages, needed=3)
    assert replay_spy.called == (count == 600)


def test_literal_wildcards_count_toward_similarity_only_in_training(spark):
    lines_df = make_log_lines(spark, ["a <*> <*> x y", "a <*> <*> p q"])
    assert collect_rows(train_templates(lines_df).templates) == [
        {"template_id": 1, "template": "a <*> <*> <*> <*>", "trained_lines": 2}
    ]
    assert merge_similar(lines_df).kept_templates == 2


def test_model_retains_training_masks_and_similarity(spark, tmp_path):
    messages = ["took 5ms here", "took 71ms here", "took 9ms there"]
    lines = [{"episode_id": "e", "log_message": message} for message in messages]
    settings = Settings(
        test_share=0, similarity=0.9, masks=(*DIGIT_MASKS, ("^took", r"$1\\"))
    )
    write_tables(tmp_path, log_lines=lines)
    model_df = jobs.template_training_job(spark, tmp_path, tmp_path, settings)
    assert [(row.template, row.size) for row in model_df.collect()] == [
        (r"$1\\ <NUM>ms here", 2),
        (r"$1\\ <NUM>ms there", 1),
    ]
    unseen_df = make_log_lines(spark, ["took 123ms here", "took xms here"])
    matched_df = load_matcher(spark, tmp_path).match(unseen_df)
    assert [row.template_id for row in matched_df.collect()] == [1, -1]


def test_tuning_evaluates_six_models_on_ingested_logs(spark, odd_data):
    train_lines = [
        line for line in run_reference_sql(odd_data, "log_rows") if line["log_message"]
    ]
    eval_lines = [
        line
        for line in run_reference_sql(odd_data, "ingest_logs_csv")
        if line["log_message"]
    ]

    def run_trial(similarity_pct, masked):
        def preprocess(line):
            return (
                re.sub("[0-9]+", "<NUM>", line["log_message"])
                if masked
                else line["log_message"]
            )

        def is_novel(tokens):
            alignments = (
                zip(template, tokens)
                for template in templates
                if len(template) == len(tokens)
            )
            return not any(
                all(a in ("<*>", b) for a, b in pairs) for pairs in alignments
            )

        rows = reference_merge(
            [(x["ingest_seq"], preprocess(x)) for x in train_lines],
            None,
            similarity_pct / 100,
        )
        templates = [row["template"].split() for row in rows[:12]]
        novel_episodes = [
            line["episode_id"]
            for line in eval_lines
            if is_novel(preprocess(line).split())
        ]
        dropped_sizes = [row["size"] for row in rows[12:]]
        counts = (
            len(templates),
            len(dropped_sizes),
            sum(dropped_sizes),
            len(eval_lines),
            len(novel_episodes),
            len(set(novel_episodes)),
        )
        return similarity_pct, masked, *counts

    result_df = jobs.template_tuning_job(spark, odd_data, Settings(max_templates=12))
    expected = [
        run_trial(pct, masked) for pct in (40, 55, 70) for masked in (False, True)
    ]
    assert sorted(result_df.collect()) == expected
    assert len({row[2:] for row in expected}) > 2
    assert [dtype for _, dtype in result_df.dtypes] == [
        "int",
        "boolean",
        *["bigint"] * 6,
    ]


def test_matcher_distinguishes_many_templates_with_same_wildcard_positions(spark):
    rows = [
        {"template_id": number, "template": f"é{number} <*>"} for number in range(2_000)
    ]
    matcher = TemplateMatcher(make_dataframe(spark, "log_templates", rows))
    matched_df = matcher.match(
        make_log_lines(spark, [f"é{number} x" for number in range(2_001)])
    )
    assert [row["template_id"] for row in collect_rows(matched_df)] == [
        *range(2_000),
        -1,
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_greedy_merge_matches_reference_on_edge_cases(spark, odd_data):
    lines = [
        line for line in run_reference_sql(odd_data, "log_rows") if line["log_message"]
    ]
    expected = reference_merge(
        (line["ingest_seq"], line["log_message"]) for line in lines
    )
    assert_same_rows(
        collect_rows(jobs.template_greedy_merge(spark, odd_data)), expected
    )


def test_training_uses_only_train_episodes(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    model = collect_rows(jobs.template_training_job(spark, data_dir, tmp_path))
    train_ids = {
        row.episode_id
        for row in episode_split(spark, data_dir).collect()
        if row.split == "train"
    }
    expected = reference_merge(
        (line["ingest_seq"], line["log_message"])
        for line in run_reference_sql(data_dir, "log_rows")
        if line["log_message"] and line["episode_id"] in train_ids
    )
    assert [(row["template"], row["size"]) for row in model] == [
        (row["template"], row["size"]) for row in expected
    ]
    for left, right in combinations((row["template"].split() for row in model), 2):
        assert (
            get_group_key(left) != get_group_key(right)
            or token_similarity(left, right) < 0.4
        )

    known_ids = json.loads(
        (tmp_path / "template_model/version-0/known_templates.json").read_text()
    )
    assert (
        known_ids
        == [row["template_id"] for row in model]
        == list(range(1, len(model) + 1))
    )
    largest = json.loads((tmp_path / "largest_templates.json").read_text())
    assert [row["template"] for row in largest] == [
        row["template"][:80] for row in model[:15]
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "limit",
    ["MAX_INLINE_TEMPLATES", "MAX_INLINE_TEMPLATE_BYTES", "MAX_INLINE_MODEL_BYTES"],
)
def test_join_fallback_for_large_model_matches_reference(
    spark, odd_data, monkeypatch, limit
):
    monkeypatch.setattr(matching, limit, 5)
    matched_df = jobs.template_match(spark, odd_data)
    assert "Join" in get_physical_plan(matched_df)
    assert_same_rows(
        collect_rows(matched_df), run_reference_sql(odd_data, "template_match")
    )


@pytest.mark.parametrize(
    ("texts", "known", "expected"),
    [
        (["a b", "a <*>", "<*> b"], None, (2, False)),
        (["a b", "a <*>"], [1], (2, True)),
        (["a b"], [], (1, True)),
        (["<*> <*>"], [1], (1, False)),
        (["A b", "a b c", "${a} 'b'"], [1], (-1, True)),
        ([], [], (-1, True)),
    ],
)
def test_matcher_prefers_most_general_template_even_if_unknown(
    spark, texts, known, expected
):
    rows = [
        {"template_id": template_id, "template": text}
        for template_id, text in enumerate(texts, 1)
    ]
    known_df = make_dataframe(
        spark,
        "known_templates",
        ({"template_id": known_id} for known_id in known or []),
    )
    matcher = TemplateMatcher(
        make_dataframe(spark, "log_templates", rows),
        None if known is None else known_df,
    )
    matched_df = matcher.match(make_log_lines(spark, ["a b", ""])).select(
        "template_id", "is_novel"
    )
    assert [tuple(row) for row in matched_df.collect()] == [expected, (None, False)]


def test_store_ignores_partially_written_model(spark, tmp_path):
    def make_model(template):
        rows = [{"template_id": 1, "template": template}]
        return TemplateModel(make_dataframe(spark, "log_templates", rows), None)

    store = TemplateStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    store.save(make_model("old"))
    with stopping_at("version-1/manifest.json"):
        store.save(make_model("half written"))
    assert store.load().templates.first().template == "old"
    store.save(make_model("new"))
    assert [row.template for row in store.load().templates.collect()] == ["new"]


def test_known_ids_are_written_as_single_sorted_array(
    spark, odd_rows, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("faultsift.sources.files._VALUES_PER_WRITE", 2)
    audit = collect_rows(jobs.template_store_audit(spark, odd_data, tmp_path))
    assert_same_rows(audit, run_reference_sql(odd_data, "template_store_audit"))
    saved_ids = json.loads(
        (tmp_path / "template_model/version-0/known_templates.json").read_text()
    )
    assert saved_ids == sorted(
        row["template_id"] for row in odd_rows["known_templates"]
    )


def test_catalog_upsert_handles_arbitrary_csv_filenames_and_appends(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", log_templates=[], known_templates=[])

    def write_and_upsert(filename, messages):
        lines = [{"log_message": message} for message in messages]
        write_csv_file(data_dir / "log_lines.csv" / filename, LOG_COLUMNS, lines)
        catalog_df = jobs.template_catalog_upsert(spark, data_dir, tmp_path / "out")
        return {
            row.template: (row.template_id, row.size) for row in catalog_df.collect()
        }

    assert write_and_upsert("day 2.csv", ["up", "up"]) == {"up": (1, 2)}
    assert write_and_upsert("day [1].csv", ["down", "up"]) == {
        "up": (1, 3),
        "down": (2, 1),
    }
    assert write_and_upsert("day 2.csv", ["up", "up", "up", "down"]) == {
        "up": (1, 4),
        "down": (2, 2),
    }


def test_catalog_upsert_counts_each_line_once(spark, odd_rows, odd_data, tmp_path):
    lines = sorted(odd_rows["log_lines"], key=lambda line: line["ingest_seq"])
    initial_dir = write_tables(
        tmp_path / "early", **{**odd_rows, "log_lines": lines[:100]}
    )
    output_dir = tmp_path / "out"
    initial_catalog = collect_rows(
        jobs.template_catalog_upsert(spark, initial_dir, output_dir)
    )
    assert_same_rows(
        initial_catalog, run_reference_sql(initial_dir, "template_catalog_upsert")
    )

    incremental_dir = write_tables(
        tmp_path / "remainder",
        log_lines=lines[100:],
        log_templates=[
            {**row, "trained_lines": row["size"]} for row in initial_catalog
        ],
        known_templates=odd_rows["known_templates"],
    )
    catalog = collect_rows(jobs.template_catalog_upsert(spark, odd_data, output_dir))
    assert_same_rows(
        drop_columns(catalog, "is_new", "added_lines"),
        drop_columns(
            run_reference_sql(incremental_dir, "template_catalog_upsert"),
            "is_new",
            "added_lines",
        ),
    )
    assert sum(row["added_lines"] for row in catalog) == len(
        run_reference_sql(odd_data, "template_match")
    )

    mtimes_before = get_file_mtimes(output_dir)
    assert_same_rows(
        collect_rows(jobs.template_catalog_upsert(spark, odd_data, output_dir)), catalog
    )
    assert get_file_mtimes(output_dir) == mtimes_before

    updated_inputs = {
        "log_lines": odd_data / "log_lines.parquet",
        "template_model": output_dir / "template_model",
    }
    new_ids = {row["template_id"] for row in catalog if row["is_new"]}
    matches = jobs.template_match(spark, updated_inputs).collect()
    assert all(row.template_id != -1 for row in matches)
    assert not any(row.is_novel for row in matches if row.template_id in new_ids)
