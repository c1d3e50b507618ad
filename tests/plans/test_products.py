"""Tests for product collection and ETL."""

import json

import pytest

from tallyhouse.errors import CheckFailedError
from tallyhouse.operators.fetch import CallFailed, FetchPolicy
from tallyhouse.plans.products import queries, sql
from tallyhouse.plans.products.collection import Collection
from tallyhouse.plans.products.etl import run_load
from tallyhouse.sources.files import read_csv
from tallyhouse.sources.folders import PartitionedTable
from tests.support import plain_json
from tests.support.comparison import assert_same_rows, collect_rows, run_sql

NO_BACKOFF_POLICY = FetchPolicy(retry_waits=(0, 0))


def _ids(spark, count):
    return spark.range(count).toDF("product_id")


def test_load_matches_reference_validation(spark, data_dir):
    _, fetch_results = run_sql(data_dir, sql.PRODUCT_COLLECT)
    fetched = [
        (product_id, body, plain_json.validate_product(plain_json.parse(body)))
        for product_id, ok, _, _, body in fetch_results
        if ok
    ]
    valid = [
        (product_id, *result.values)
        for product_id, _, result in fetched
        if not result.errors
    ]
    errors = [
        (product_id, *error, body)
        for product_id, body, result in fetched
        for error in result.errors
    ]
    n_requested = len(fetch_results)
    n_fetched = len(fetched)
    n_valid = len(valid)

    assert_same_rows(queries.product_etl(spark, data_dir), valid)
    assert_same_rows(queries.product_rejects(spark, data_dir), errors)
    assert_same_rows(
        queries.product_etl_summary(spark, data_dir),
        [
            (
                n_requested,
                n_requested - n_fetched,
                n_fetched,
                n_valid,
                n_fetched - n_valid,
                n_valid,
            )
        ],
    )


def test_second_load_overwrites_both_outputs(spark, tmp_path):
    async def lookup(request, attempt):
        product_id = request["product_id"]
        price = -1 if product_id in (5, 17, 42) else 10 + product_id / 2
        return json.dumps(
            {"id": product_id, "name": "Lamp", "category": " HOME ", "price": price}
        )

    run_load(_ids(spark, 90), lookup, str(tmp_path))
    result = run_load(_ids(spark, 60), lookup, str(tmp_path))

    assert tuple(result.summary.first()) == (60, 0, 60, 57, 3, 57)
    assert_same_rows(result.products.select("category").distinct(), [("home",)])
    assert_same_rows(result.rejects.select("product_id"), [(5,), (17,), (42,)])
    csv_df = read_csv(spark, f"{tmp_path}/products.csv", result.products.schema)
    assert_same_rows(csv_df, collect_rows(result.products))


def test_retry_fetches_only_dead_letter_keys_until_none_remain(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    async def lookup(request, attempt):
        product_id = request["product_id"]
        (calls_dir / f"{product_id}-{attempt}").touch(exist_ok=False)
        if attempt <= 3 * product_id:
            raise CallFailed("busy")
        return f"body {product_id}"

    collector = Collection(spark, str(tmp_path), lookup, NO_BACKOFF_POLICY)
    collector.start(_ids(spark, 3))
    assert_same_rows(collector.dead_letter(), [(1, 3, "busy"), (2, 3, "busy")])
    collector.retry()
    assert_same_rows(collector.dead_letter(), [(2, 6, "busy")])
    collector.retry()

    expected = [
        (0, 1, 1, None, "body 0"),
        (1, 2, 4, None, "body 1"),
        (2, 3, 7, None, "body 2"),
    ]
    assert_same_rows(collector.state(), expected)
    assert len(list(calls_dir.iterdir())) == 1 + 4 + 7
    assert sorted(path.name for path in (tmp_path / "dead_letter").iterdir()) == [
        "run=1",
        "run=2",
    ]
    with pytest.raises(CheckFailedError, match="started already"):
        collector.start(_ids(spark, 3))


def test_incomplete_dead_letter_partition_is_rewritten(spark, tmp_path):
    async def lookup(request, attempt):
        raise CallFailed("down")

    collector = Collection(spark, str(tmp_path), lookup, NO_BACKOFF_POLICY)
    collector.start(_ids(spark, 2))
    for path in (tmp_path / "dead_letter" / "run=1").iterdir():
        path.unlink()
    assert_same_rows(collector.dead_letter(), [(0, 3, "down"), (1, 3, "down")])


def test_resumed_collection_skips_completed_buckets(spark, tmp_path, monkeypatch):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    async def lookup(request, attempt):
        (calls_dir / str(request["product_id"])).touch(exist_ok=False)

    def interrupt_on_third_bucket(
        partitioned_table, name, df, original_write=PartitionedTable.write
    ):
        if name.startswith("2of"):
            raise KeyboardInterrupt
        return original_write(partitioned_table, name, df)

    policy = FetchPolicy(retry_waits=(), bucket_keys=20)
    collector = Collection(spark, str(tmp_path), lookup, policy)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "write", interrupt_on_third_bucket)
        collector.start(_ids(spark, 70))
    assert 0 < len(list(calls_dir.iterdir())) < 70 and not collector.runs()

    collector.start(_ids(spark, 70))
    assert_same_rows(
        collector.state(), [(product_id, 1, 1, None, None) for product_id in range(70)]
    )
