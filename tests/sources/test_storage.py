"""Tests for report history, catalog tables and scratch storage."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyhouse.errors import ConfigurationError, MissingInputError, OutputExistsError
from tallyhouse.session import temporary_settings
from tallyhouse.sizing import fits_broadcast
from tallyhouse.sources import filesystem
from tallyhouse.sources.catalog import Namespace, scratch_namespace
from tallyhouse.sources.reports import ReportStore
from tallyhouse.workspace import RollingScratchTable, materialize, new_scratch_path
from tests.support.comparison import assert_same_rows

MARCH, MAY = "20260301_090000", "20260501_090000"


def test_rerun_overwrites_only_its_own_partition(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    for run_stamp, row_count in ((MARCH, 1), (MAY, 3), (MAY, 2)):
        store.save("figures", run_stamp, spark.range(row_count))
    assert_same_rows(store.history("figures"), [(MARCH, 0), (MAY, 0), (MAY, 1)])
    assert spark.read.parquet(f"{tmp_path}/figures").count() == 3
    assert (
        len(list(tmp_path.glob(f"figures/_replaced/*/run_stamp={MAY}/_SUCCESS"))) == 1
    )


def test_failed_rerun_preserves_existing_report(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    store.save("figures", MAY, spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        store.save(
            "figures",
            MAY,
            spark.range(1).selectExpr("int(raise_error('stopped')) AS id"),
        )
    assert_same_rows(store.history("figures"), [(MAY, 0)])


def test_history_ignores_incomplete_reports(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        store.history("figures")
    store.save("figures", MARCH, spark.range(1))
    incomplete_dir = tmp_path / "figures" / f"run_stamp={MAY}"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_text("cut short")
    assert_same_rows(store.history("figures"), [(MARCH, 0)])


def test_rejects_path_traversal_in_run_stamp(spark, tmp_path):
    with pytest.raises(ConfigurationError, match="run stamp"):
        ReportStore(spark, str(tmp_path)).save("figures", "x/../..", spark.range(1))


def test_namespace_recreates_appends_and_counts_rows(spark, table):
    with scratch_namespace(spark, "trial") as namespace:
        assert namespace.row_counts().isEmpty()
        original_df = namespace.replace_table("items", "id bigint", spark.range(5))
        namespace.recreate_table("items", "id bigint, state varchar(4) DEFAULT 'new'")
        namespace.insert("items", spark.range(1))
        namespace.insert("items", table("state string, id int", [(None, 1)]))
        namespace.recreate_table("unused", "id bigint")
        assert_same_rows(namespace.table("items"), [(0, "new"), (1, None)])
        assert_same_rows(namespace.row_counts(), [("items", 2), ("unused", 0)])
    assert not spark.catalog.databaseExists(namespace.name)
    assert original_df.count() == 5


def test_recreate_table_refuses_to_drop_managed_table(spark):
    with scratch_namespace(spark, "trial") as namespace:
        spark.range(2).write.saveAsTable(f"{namespace.name}.items")
        with pytest.raises(OutputExistsError, match="losing data"):
            namespace.recreate_table("items", "id bigint")


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    namespace = Namespace.create(spark, "relative", os.path.relpath(tmp_path))
    namespace.replace_table("items", "id bigint", spark.range(1))
    assert list(tmp_path.glob("items/*/*.parquet"))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_previous_scratch_table_is_deleted_only_after_next_write_succeeds(spark):
    scratch_table = RollingScratchTable()
    first_df = scratch_table.materialize(spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        scratch_table.materialize(
            first_df.selectExpr("int(raise_error('stopped')) AS id")
        )
    second_df = scratch_table.materialize(first_df.selectExpr("id + 1 AS id"))
    assert_same_rows(second_df, [(1,)])
    assert not filesystem.exists(spark, first_df.inputFiles()[0])


@pytest.mark.parametrize(
    "limit, fits",
    [("-1", False), ("7999b", False), ("8000", True), ("7k", False), ("1MB", True)],
)
def test_broadcast_threshold_accepts_any_size_unit(spark, limit, fits):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert fits_broadcast(spark.range(1000)) == fits


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "step")
