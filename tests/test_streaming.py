"""Test that streams match batch results across batch boundaries, arrival orders and restarts."""

import threading
import time
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from faultsift.catalog import QUERIES
from faultsift.schemas import LOG_COLUMNS, METRIC_COLUMNS
from faultsift.streaming.runner import TriggerConfig
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    collect_rows,
    run_reference_sql,
    stopping_at,
    write_tables,
)

METRICS, LOGS = "metric_samples", "log_lines"
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_input_file(data_dir, table, rows):
    folder = data_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    staging_path = data_dir / "draft"
    pq.write_table(make_arrow_table(table, rows), staging_path)
    staging_path.rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def run_three_batches_with_restart(
    spark, query_name, tables, last_table, rows_by_table, folder
):
    """Write the rows out of arrival order, fail the second micro-batch and restart the stream."""
    model_tables = {
        table: rows_by_table[table] for table in ("log_templates", "known_templates")
    }
    data_dir = write_tables(folder / "data", **model_tables)
    for batch_id in range(3):
        for offset, table in enumerate(tables):
            write_input_file(
                data_dir, table, rows_by_table[table][(batch_id + offset) % 3 :: 3]
            )
        if batch_id == 1:
            with stopping_at(f"/{last_table}/_commits/1"):
                QUERIES[query_name](spark, data_dir, folder / "out", ONE_FILE_PER_BATCH)
    return collect_rows(
        QUERIES[query_name](spark, data_dir, folder / "out", ONE_FILE_PER_BATCH)
    )


def make_large_model(rows_by_table):
    """Add non-matching templates that exceed the count and length limits for inlining in tasks."""
    templates = [*(f"unused{i} <*>" for i in range(2_049)), "long" * 9_000]
    extra_rows = [
        {"template_id": 10_000 + i, "template": text}
        for i, text in enumerate(templates)
    ]
    return {
        **rows_by_table,
        "log_templates": rows_by_table["log_templates"] + extra_rows,
    }


def test_refreshed_matrix_matches_full_batch_recompute(
    spark, odd_rows, odd_data, tmp_path
):
    combined_tables = {table: list(rows) for table, rows in odd_rows.items()}
    feeds = {"metrics": (METRICS, METRIC_COLUMNS), "logs": (LOGS, LOG_COLUMNS)}
    for line in run_reference_sql(odd_data, "landed_csv"):
        if line["feed"] in feeds and line["fields"]:
            table, columns = feeds[line["feed"]]
            record = dict(zip(columns, line["fields"]))
            combined_tables[table].append(
                {"ingest_seq": 10**12 + line["line_seq"], **record}
            )
    combined_dir = write_tables(tmp_path / "whole", **combined_tables)
    initial_steps, total_steps = (
        {
            row["episode_id"]: row["step_count"]
            for row in run_reference_sql(data_dir, "metric_features_upsert")
        }
        for data_dir in (odd_data, combined_dir)
    )
    expected = run_reference_sql(combined_dir, "unsplit_matrix")
    for row in expected:
        row["step_count"] = total_steps[row["episode_id"]]
        row["landed_steps"] = row["step_count"] - initial_steps.get(
            row["episode_id"], 0
        )
    assert any(row["landed_steps"] for row in expected)

    write_tables(
        tmp_path / "data", **{table: odd_rows[table] for table in (METRICS, LOGS)}
    )
    query_name = "stream_matrix_refresh_job"
    result = run_three_batches_with_restart(
        spark, query_name, ["landing_lines"], "matrix", odd_rows, tmp_path
    )
    assert_same_rows(result, expected)


def test_active_episodes_are_counted_across_batches(
    spark, odd_rows, odd_data, tmp_path
):
    hot_key_rows = [
        {"ingest_seq": i, "episode_id": str(i), "service": "busy", "timestamp": "7200"}
        for i in range(30_000)
    ]
    rows_by_table = {**odd_rows, LOGS: odd_rows[LOGS] + hot_key_rows + hot_key_rows[1:]}
    result = run_three_batches_with_restart(
        spark, "stream_active_episodes_approx", [LOGS], "hours", rows_by_table, tmp_path
    )
    episodes_by_service_hour = defaultdict(list)
    for line in run_reference_sql(tmp_path / "data", "log_rows"):
        if line["episode_id"] and line["event_time"]:
            hour = line["event_time"].replace(minute=0, second=0, microsecond=0)
            episodes_by_service_hour[line["service"], hour].append(line["episode_id"])
    assert len(result) == len(episodes_by_service_hour)
    for row in result:
        episode_ids = episodes_by_service_hour[
            row["service"], row["hour_start"].replace(tzinfo=None)
        ]
        assert row["line_count"] == len(episode_ids)
        assert row["episodes"] == pytest.approx(len(set(episode_ids)), rel=0.03)
