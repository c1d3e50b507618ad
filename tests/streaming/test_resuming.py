"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

from random import Random

import pytest

from tallyhouse.plans.feeds.definitions import USERS
from tallyhouse.plans.feeds.intake import (
    validate_documents,
    filter_feed_documents,
    split_validation_results,
)
from tallyhouse.sources.tables import load_table
from tallyhouse.streaming import aggregations, sql
from tallyhouse.streaming.current_table import UpsertTable
from tallyhouse.streaming.intake import StreamingIngestion
from tests.support.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.folders import write_tables
from tests.support.odd_rows import EDGE_CASE_ROWS


def _run_with_restarts(spark, job, table_name, tmp_path):
    """Write shuffled rows as three files, restarting the job after each and simulating one crash.

    Yields the data directory and the output directory each time the stream has caught up.
    """
    rows = Random(4).sample(EDGE_CASE_ROWS[table_name], len(EDGE_CASE_ROWS[table_name]))
    output_dir = tmp_path / "output"
    for file_index in range(3):
        data_dir = write_tables(
            tmp_path / "arrivals", **{table_name: rows[file_index::3]}
        )
        job.start(spark, data_dir, str(output_dir)).awaitTermination()
        yield data_dir, str(output_dir)
        if file_index == 1:
            # Simulate a crash after the batch is written but before it is committed to the checkpoint.
            for commit_file in (output_dir / "checkpoint" / "commits").glob("*1*"):
                commit_file.unlink()


@pytest.mark.parametrize(
    "name", ["LOG_COUNTS", "LOG_ERROR_RATE", "EVENT_SUMMARY", "VIEWING_BINGE"]
)
def test_aggregations_match_sql_after_each_input_file(spark, tmp_path, name):
    job = getattr(aggregations, name)
    statement = getattr(sql, f"{name}_STREAM")
    for data_dir, output_dir in _run_with_restarts(spark, job, job.table, tmp_path):
        assert_matches_sql(job.read(spark, output_dir), data_dir, statement)


def test_records_are_appended_exactly_once(spark, tmp_path):
    job = StreamingIngestion(USERS)
    *_, (data_dir, output_dir) = _run_with_restarts(spark, job, "json_files", tmp_path)
    documents_df = filter_feed_documents(
        load_table(spark, data_dir, "json_files"), USERS
    )
    expected = split_validation_results(validate_documents(documents_df, USERS), USERS)
    for name, actual_df in vars(job.read(spark, output_dir)).items():
        assert_same_rows(actual_df, collect_rows(getattr(expected, name)))


def test_upsert_table_reads_only_latest_snapshot_and_later_changes(
    spark, table, tmp_path
):
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"], changes_per_snapshot=2)
    expected = {}
    for batch_id, key in enumerate(["a", None, "a", "b", None]):
        upsert_table.apply(table("key string, value int", [(key, batch_id)]), batch_id)
        expected[key] = batch_id
        assert_same_rows(upsert_table.read(), expected.items())
    scanned_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in upsert_table.read().inputFiles()
    }
    assert scanned_dirs == {"snapshots/batch=3", "changes/batch=4"}


def test_starting_stream_does_not_modify_session_config(spark, odd_dir, tmp_path):
    original_conf = spark.conf.getAll
    aggregations.LOG_ERROR_RATE.start(spark, odd_dir, str(tmp_path)).awaitTermination()
    assert spark.conf.getAll == original_conf
