"""Test the rows, train/test splits and output files of the feature matrix jobs."""

import json
from collections import Counter, defaultdict

import pytest

from faultsift.operators.log_features import LOG_FEATURES
from faultsift.operators.matrix import FEATURES, METADATA_COLUMNS
from faultsift.plans import matrices
from faultsift.plans.logs import episode_split
from faultsift.plans.templates import template_training_job
from faultsift.schemas import LOG_COLUMNS, METRIC_COLUMNS
from faultsift.settings import Settings
from tests.helpers import (
    assert_same_rows,
    assert_stratified,
    read_csv_rows,
    collect_rows,
    run_reference_sql,
    drop_columns,
    write_csv_file,
    write_tables,
)
from tests.odd_tables import START_EPOCH_S, format_csv_line


def assert_written(folder, matrix, features):
    """Assert that the X files contain only the expected features and align with y row by row."""
    assert json.loads((folder / "feature_names.json").read_text()) == list(features)
    for split in ("train", "test"):
        x, y = read_csv_rows(folder / f"X_{split}"), read_csv_rows(
            folder / f"y_{split}"
        )
        assert list(x[0]) == list(features)
        actual = [
            {name: float(value) if value else None for name, value in x_row.items()}
            | y_row
            for x_row, y_row in zip(x, y, strict=True)
        ]
        expected = [
            {name: None if row[name] is None else float(row[name]) for name in features}
            | {"failure_mode": row["failure_mode"]}
            for row in matrix
            if row["split"] == split
        ]
        assert_same_rows(actual, expected)


@pytest.fixture
def odd_csv_data(odd_rows, tmp_path):
    """Write edge-case metrics and logs as CSV in arrival order, and known template IDs as JSON."""
    folder = write_tables(
        tmp_path / "csv files", log_templates=odd_rows["log_templates"]
    )
    known_ids = [row["template_id"] for row in odd_rows["known_templates"]]
    (folder / "known_templates.json").write_text(json.dumps(known_ids, indent=2))
    for table, columns in (
        ("metric_samples", METRIC_COLUMNS),
        ("log_lines", LOG_COLUMNS),
    ):
        rows = sorted(odd_rows[table], key=lambda row: row["ingest_seq"])
        for file_name, chunk in (("day 1.csv", rows[:100]), ("day 2.csv", rows[100:])):
            write_csv_file(folder / f"{table}.csv" / file_name, columns[::-1], chunk)
    return folder


@pytest.mark.usefixtures("as_on_a_cluster")
def test_feature_matrix_is_identical_for_parquet_and_csv(
    spark, odd_data, odd_csv_data, tmp_path
):
    matrix = collect_rows(matrices.feature_matrix_job(spark, odd_data, tmp_path))
    assert_same_rows(
        drop_columns(matrix, "split"), run_reference_sql(odd_data, "unsplit_matrix")
    )
    assert_stratified(matrix)

    assert_same_rows(
        collect_rows(matrices.feature_matrix_job(spark, odd_csv_data, tmp_path)), matrix
    )
    assert_written(tmp_path / "feature_matrix", matrix, FEATURES)
    report = json.loads((tmp_path / "feature_matrix/report.json").read_text())
    assert report["shape"] == [len(matrix), 35]
    assert report["rows"] == Counter(row["split"] for row in matrix)
    dropped_rows = run_reference_sql(odd_data, "metrics_dropped_rows")
    assert report["repeated_rows"] == {
        "metric_samples": sum(row["reason"] == "repeat" for row in dropped_rows),
        "log_lines": sum(
            not line["is_first"] for line in run_reference_sql(odd_data, "log_rows")
        ),
    }


def test_class_balance_matches_matrix_counts(spark, odd_data):
    matrix = collect_rows(matrices.feature_matrix(spark, odd_data))
    balance = collect_rows(matrices.split_class_balance(spark, odd_data))
    assert sum(row["episodes"] for row in balance) == len(matrix)
    for row in balance:
        class_rows = [
            episode
            for episode in matrix
            if episode["failure_mode"] == row["failure_mode"]
        ]
        for split in ("train", "test"):
            flags = [
                e["log_has_novel_template"] for e in class_rows if e["split"] == split
            ]
            assert (row[f"{split}_episodes"], row[f"novel_{split}"]) == (
                len(flags),
                sum(flags),
            )
        assert row["in_both_splits"] == (
            len({episode["split"] for episode in class_rows}) == 2
        )


def test_leakage_audit_compares_matrix_and_log_splits(spark, odd_data):
    matrix_df = matrices.feature_matrix(spark, odd_data).select(*METADATA_COLUMNS)
    assert_same_rows(
        collect_rows(matrices.compute_matrix_split(spark, odd_data)),
        collect_rows(matrix_df),
    )
    log_splits = dict(
        episode_split(spark, odd_data).select("episode_id", "split").collect()
    )
    leak_flags = defaultdict(list)
    for episode in matrix_df.filter("split = 'test'").collect():
        leak_flags[episode.failure_mode].append(
            log_splits[episode.episode_id] == "train"
        )
    assert sorted(matrices.split_leakage_audit(spark, odd_data).collect()) == [
        (label, len(flags), sum(flags), sum(flags) / len(flags))
        for label, flags in sorted(leak_flags.items())
    ]


def test_log_matrix_includes_duplicates_and_uses_episode_split(
    spark, odd_data, tmp_path, caplog
):
    matrix = collect_rows(matrices.log_matrix_job(spark, odd_data, tmp_path))
    assert_written(tmp_path / "log_matrix", matrix, LOG_FEATURES)
    columns = ("episode_id", "failure_mode", "split")
    assert_same_rows(
        [
            {col: row[col] for col in columns} | {"line_count": row["log_count"]}
            for row in matrix
        ],
        collect_rows(episode_split(spark, odd_data)),
    )
    novel_ids = {
        line["episode_id"]
        for line in run_reference_sql(odd_data, "matched_rows")
        if line["is_novel"]
    }
    assert {
        row["episode_id"] for row in matrix if row["log_has_novel_template"]
    } == novel_ids
    assert "train episodes have novel templates" in caplog.text

    lines = run_reference_sql(odd_data, "log_rows")
    for row in matrix:
        episode_lines = [
            line for line in lines if line["episode_id"] == row["episode_id"]
        ]
        severities = [line["severity"] for line in episode_lines]
        assert row["log_max_severity"] == max(severities)
        assert row["log_critical_count"] == severities.count(4)
        assert row["log_severity_ratio"] == round(
            severities.count(4) / len(episode_lines), 6
        )
        assert row["log_has_exception"] == any(
            line["exception_type"] for line in episode_lines
        )
        assert row["log_exception_type_encoded"] == max(
            line["exception_code"] for line in episode_lines
        )
    balance = read_csv_rows(tmp_path / "log_matrix/label_balance")
    label_counts = {label["failure_mode"]: int(label["episodes"]) for label in balance}
    assert label_counts == Counter(row["failure_mode"] for row in matrix)


def test_novel_template_flag_is_zero_without_model(spark, odd_data, caplog):
    matrix_df = matrices.log_matrix(
        spark, {"log_lines": odd_data / "log_lines.parquet"}
    )
    assert {row.log_has_novel_template for row in matrix_df.collect()} == {0}
    assert "log_has_novel_template will be 0" in caplog.text


def make_lines_with_unique_messages():
    """Build logs for 20 synthetic episodes sharing one template; a-j also log a unique token."""
    lines = [
        (episode_id, f"took {ord(episode_id)}ms")
        for episode_id in "abcdefghijklmnopqrst"
    ]
    lines += [(episode_id, episode_id * 3) for episode_id in "abcdefghij"]
    return [
        {
            "episode_id": episode_id,
            "failure_mode": "PRIVATE" if episode_id <= "j" else "SHARED",
            "elapsed_s": "0",
            "timestamp": str(START_EPOCH_S),
            "log_message": message,
        }
        for episode_id, message in lines
    ]


def assert_only_unique_test_episodes_are_novel(matrix):
    assert_stratified(matrix)
    for row in matrix:
        expected_novel = row["split"] == "test" and row["failure_mode"] == "PRIVATE"
        assert row["log_has_novel_template"] == expected_novel


def test_retraining_does_not_leak_test_episodes(spark, tmp_path):
    lines = make_lines_with_unique_messages()
    log_only = [{**line, "episode_id": "logs only"} for line in lines]
    data_dir = write_tables(
        tmp_path / "data", metric_samples=lines, log_lines=lines + log_only
    )
    matrix = collect_rows(matrices.retrain_and_rebuild_job(spark, data_dir, tmp_path))
    assert_only_unique_test_episodes_are_novel(matrix)
    assert_written(tmp_path / "feature_matrix", matrix, FEATURES)

    input_paths = {
        path.stem: path for path in [*data_dir.iterdir(), tmp_path / "template_model"]
    }
    assert_same_rows(collect_rows(matrices.feature_matrix(spark, input_paths)), matrix)


def test_matrix_job_warns_when_templates_were_trained_on_test_episodes(
    spark, tmp_path, caplog
):
    lines = make_lines_with_unique_messages()
    write_tables(tmp_path, metric_samples=lines, log_lines=lines)
    template_training_job(spark, tmp_path, tmp_path, Settings(test_share=0))
    matrices.feature_matrix_job(spark, tmp_path, tmp_path)
    report = json.loads((tmp_path / "feature_matrix/report.json").read_text())
    assert report["test_episodes_learned_from"] == 4
    assert "learned from 4 test episodes" in caplog.text


def test_log_workflow_does_not_leak_test_episodes(spark, tmp_path):
    csv_lines = [
        format_csv_line(map(line.get, LOG_COLUMNS))
        for line in make_lines_with_unique_messages()
    ]
    landing_rows = [
        {"feed": "logs", "file_name": "f", "line": text}
        for text in [*csv_lines, "cut,off"]
    ]
    data_dir = write_tables(tmp_path / "data", landing_lines=landing_rows)
    matrix = collect_rows(matrices.raw_log_workflow_job(spark, data_dir, tmp_path))
    assert_only_unique_test_episodes_are_novel(matrix)
    assert_written(tmp_path / "workflow_matrix", matrix, matrices.WORKFLOW_FEATURES)
    report = json.loads((tmp_path / "workflow_matrix/report.json").read_text())
    assert report["corrupt_records"] == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_log_workflow_counts_match_reference_on_edge_case_files(spark, odd_data):
    records_by_episode = defaultdict(list)
    for record in sorted(
        run_reference_sql(odd_data, "ingest_logs_csv"), key=lambda row: row["line_seq"]
    ):
        records_by_episode[record["episode_id"]].append(record)
    matrix = collect_rows(matrices.raw_log_workflow_job(spark, odd_data))
    assert {row["episode_id"] for row in matrix} == set(records_by_episode)
    for row in matrix:
        records = records_by_episode[row["episode_id"]]
        level_counts = Counter(record["log_level"] for record in records)
        assert (row["failure_mode"], row["log_count"]) == (
            records[0]["failure_mode"],
            len(records),
        )
        assert row["warning_count"] == level_counts["WARN"] + level_counts["WARNING"]
        assert row["error_count"] == level_counts["ERROR"]
        assert (
            row["log_critical_count"]
            == level_counts["CRITICAL"] + level_counts["FATAL"]
        )
        assert row["log_has_exception"] == any(
            record["exception_type"] for record in records
        )
