"""Test that incremental jobs resume after an interruption and are idempotent."""

from collections import Counter

from faultsift.plans import incremental
from faultsift.schemas import LOG_COLUMNS, METRIC_COLUMNS
from faultsift.sources.archive import LabelArchive
from faultsift.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    get_file_mtimes,
    collect_rows,
    run_reference_sql,
    stopping_at,
    write_csv_file,
    write_tables,
)


def test_merge_resumes_after_interruption_and_is_idempotent(spark, odd_data, tmp_path):
    expected = run_reference_sql(odd_data, "metrics_merge_landed")
    with stopping_at("clean_metrics/_commits/1"):
        incremental.metrics_merge_landed(spark, odd_data, tmp_path)
    assert_same_rows(
        collect_rows(incremental.metrics_merge_landed(spark, odd_data, tmp_path)),
        expected,
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(
        collect_rows(incremental.metrics_merge_landed(spark, odd_data, tmp_path)),
        expected,
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_upsert_resumes_after_interruption_and_is_idempotent(spark, odd_data, tmp_path):
    with stopping_at("episode_features/_commits/1"):
        incremental.metric_features_upsert(spark, odd_data, tmp_path)
    first_batch_mtimes = get_file_mtimes(tmp_path / "episode_features/batches-0-0")
    resumed_df = incremental.metric_features_upsert(
        spark, odd_data, tmp_path, batches=2
    )
    assert_same_rows(
        collect_rows(resumed_df), run_reference_sql(odd_data, "metric_features_upsert")
    )
    assert (
        get_file_mtimes(tmp_path / "episode_features/batches-0-0") == first_batch_mtimes
    )

    mtimes_before = get_file_mtimes(tmp_path)
    table = incremental.MetricFeatureTable(spark, str(tmp_path))
    table.apply(read_table(spark, odd_data, "metric_samples"))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_archive_resumes_losslessly_and_is_overwritten_by_next_run(
    spark, odd_rows, odd_data, tmp_path
):
    output_dir = tmp_path / "out"
    with stopping_at(r"logs/labels/label=LATENCY_SPIKE-\w+/_APPENDED"):
        incremental.append_by_mode_job(spark, odd_data, output_dir)
    mtimes_before = get_file_mtimes(output_dir / "logs/labels")
    partial_df = LabelArchive(spark, str(output_dir / "logs"), LOG_COLUMNS).read()
    labels = {row.failure_mode for row in partial_df.collect()}
    assert "CACHE_STAMPEDE" in labels and not labels & {"LATENCY_SPIKE", "NONE"}
    counts = collect_rows(incremental.append_by_mode_job(spark, odd_data, output_dir))
    assert_same_rows(counts, run_reference_sql(odd_data, "append_by_mode_job"))
    assert mtimes_before.items() <= get_file_mtimes(output_dir).items()
    assert Counter(
        tuple(row.items()) for row in read_csv_rows(output_dir / "logs")
    ) == Counter(
        tuple((name, row.get(name) or "") for name in LOG_COLUMNS)
        for row in odd_rows["log_lines"]
    )

    new_rows = [{"episode_id": "e", "failure_mode": "OTHER"}]
    new_data_dir = write_tables(
        tmp_path / "later", metric_samples=new_rows, log_lines=new_rows, trace_spans=[]
    )
    counts = collect_rows(
        incremental.append_by_mode_job(spark, new_data_dir, output_dir)
    )
    assert_same_rows(counts, run_reference_sql(new_data_dir, "append_by_mode_job"))


def make_steps(episode_id, count, cpu):
    base_row = {
        "episode_id": episode_id,
        "failure_mode": "NONE",
        "cpu_utilization": cpu,
    }
    return [{**base_row, "elapsed_s": 2 * step} for step in range(count)]


def test_upsert_ingests_out_of_order_and_appended_csv_files(spark, tmp_path):
    def write_and_upsert(file_name, rows):
        write_csv_file(
            tmp_path / "metric_samples.csv" / file_name, METRIC_COLUMNS, rows
        )
        df = incremental.metric_features_upsert(
            spark, tmp_path, tmp_path / "out", batches=1
        )
        return {row.episode_id: (row.step_count, row.cpu_max) for row in df.collect()}

    assert write_and_upsert("day 2.csv", make_steps("a", 10, 1)) == {"a": (10, 1)}
    late_rows = make_steps("b", 14, 2) + make_steps("a", 10, 9)
    assert write_and_upsert("day 1.csv", late_rows) == {"a": (10, 1), "b": (14, 2)}
    assert write_and_upsert("day 2.csv", make_steps("a", 12, 1)) == {
        "a": (12, 1),
        "b": (14, 2),
    }
