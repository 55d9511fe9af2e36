"""Test the command-line interface and job output and checkpoint locations."""

import json
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pytest

from faultsift import __main__ as command_line
from faultsift.catalog import QUERIES
from faultsift.plans.logs import episode_split
from faultsift.session import get_shared_folder
from faultsift.settings import Settings
from faultsift.templates.store import TemplateStore
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_reference_sql,
)


@pytest.fixture
def run(spark):
    with patch.object(command_line, "build_session", return_value=spark):
        yield lambda *args: command_line.main([str(arg) for arg in args])


def test_help_lists_every_job(run, capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_failed_checks_and_missing_tables_exit_with_error(
    run, odd_data, tmp_path, caplog
):
    assert run("failure_signature_job", "--data", odd_data) == 1
    assert "LATENCY_SPIKE heap_p99_corr is None" in caplog.text
    assert run("logs_clean", "--data", tmp_path) == 1


def test_cli_flags_map_to_job_settings(spark, run, odd_data, tmp_path):
    flags = [
        "--test-share",
        "1/2",
        "--seed",
        7,
        "--max-templates",
        3,
        "--similarity",
        0.9,
    ]
    flags += ["--mask", "[0-9]+", "#", "--data", odd_data, "--out", tmp_path]
    assert run("template_training_job", *flags) == 0
    store = TemplateStore(spark, f"{tmp_path}/template_model")
    assert (store.load().templates.count(), store.load().masks) == (
        3,
        (("[0-9]+", "#"),),
    )
    split_df = episode_split(spark, odd_data, Settings(test_share=0.5, seed=7))
    train_ids_df = split_df.filter("split = 'train'").select("episode_id")
    assert_same_rows(collect_rows(store.trained_on()), collect_rows(train_ids_df))
    assert (
        json.loads((tmp_path / "template_counts.json").read_text())["dropped_lines"] > 0
    )


def test_metrics_clean_reports_duplicates_in_single_scan(spark, run, odd_data, caplog):
    assert run("metrics_clean", "--data", odd_data) == 0
    duplicate_count = sum(
        row["reason"] == "repeat"
        for row in run_reference_sql(odd_data, "metrics_dropped_rows")
    )
    assert f"'repeated_rows': {duplicate_count}" in caplog.text
    assert (
        get_physical_plan(QUERIES["metrics_clean"](spark, odd_data)).count("ReadSchema")
        == 1
    )


def make_fake_cluster_session(conf):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))
