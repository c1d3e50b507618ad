"""Tests for joins, lookups, row replication, pivots and reconciliation."""

from collections import ChainMap
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import CheckFailedError
from tallyhouse.operators import pivots
from tallyhouse.operators.changes import upsert
from tallyhouse.operators.joins import (
    join_group_aggregates,
    audited_lookup,
    cross_join_distinct_values,
    lookup,
    with_group_aggregates,
)
from tallyhouse.operators.reconcile import diff_tables
from tallyhouse.operators.rows import replicate_rows
from tallyhouse.session import temporary_settings
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.plans import NO_AUTO_BROADCAST


@pytest.fixture(params=[{}, NO_AUTO_BROADCAST], ids=["small", "large"])
def either_size(spark, request):
    """Run a test twice: with default settings and with automatic broadcast joins disabled."""
    with temporary_settings(spark, request.param):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with many rare join keys and three hot keys: null, unmatched and matched."""
    key_expr = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN 4 ELSE int(id div 2) END AS key"
    return spark.range(6000).selectExpr("id % 7 AS value", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_native_join(spark, skewed, either_size, how):
    names_df = spark.range(0, 2000, 2).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup(skewed, names_df, "key", how)
    assert joined_df.columns[:2] == skewed.columns
    assert_same_rows(
        joined_df,
        collect_rows(skewed.join(names_df, "key", how).select(*joined_df.columns)),
    )


def test_group_aggregates_match_native_window(skewed, either_size):
    expected = collect_rows(
        skewed.selectExpr("*", "sum(value) OVER (PARTITION BY key)")
    )
    assert_same_rows(
        with_group_aggregates(skewed, ["key"], total="sum(value)"), expected
    )
    totals_df = skewed.groupBy("key").agg(F.sum("value").alias("total"))
    assert_same_rows(join_group_aggregates(skewed, totals_df, ["key"]), expected)


def test_upsert_overwrites_all_but_preserved_columns(table, either_size):
    schema = "since int, key int, value string"
    target_df = table(schema, [(1, 1, "kept"), (1, 2, "old")])
    merged_df = upsert(
        target_df, table(schema, [(2, 2, None), (2, 3, "new")]), ["key"], keep=["since"]
    )
    assert_same_rows(merged_df, [(1, 1, "kept"), (1, 2, None), (2, 3, "new")])


def test_audited_lookup_counts_unmatched_rows(table):
    df = table("key string", [("a",), ("a",), ("b",), ("c",), (None,)])
    owners_df = table("key string, owner string", [("a", "x"), ("b", None)])
    result = audited_lookup(df, owners_df, "key")
    assert (result.rows_before, result.rows_after, result.unmatched) == (5, 5, 2)


def test_audited_lookup_raises_on_join_fan_out(table):
    duplicate_keys_df = table("key string, owner string", [("a", "x"), ("a", "y")])
    with pytest.raises(CheckFailedError, match="1 rows into 2"):
        audited_lookup(table("key string", [("a",)]), duplicate_keys_df, "key")


@pytest.mark.parametrize("block_size", [3, 1000])
def test_cross_join_is_complete_above_and_below_block_size(table, block_size):
    names = ["a", "a", None]
    source_df = table("value int", [(n % 10,) for n in range(30)] + [(None,)])
    result_df = cross_join_distinct_values(
        table("name string", zip(names)), source_df, "value", block_size=block_size
    )
    assert_same_rows(result_df, product(names, range(10)))


def test_replicate_rows_spreads_large_counts_across_partitions(table):
    counts = {"none": 0, "one": 1, "chunk": 10, "many": 1001}
    replicated_df = replicate_rows(
        table("name string, copies bigint", counts.items()), "copies", chunk=10
    )
    assert_same_rows(
        replicated_df, [(name,) for name, count in counts.items() for _ in range(count)]
    )
    assert (
        replicated_df.where("name = 'many'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_pivot_disambiguates_column_names_differing_only_in_case(table):
    long_df = table(
        "row string, kind string, total int",
        [
            ("r1", "A", 1),
            ("r1", "a", 2),
            ("r2", "a.b", 3),
            ("r2", "Row", 4),
            ("r2", None, 5),
        ],
    )
    wide_df = pivots.pivot_wider(long_df, "row", "kind", "total")
    assert wide_df.columns == ["row", "A", "Row_2", "a_2", "a.b"]
    assert_same_rows(wide_df, [("r1", 1, 0, 2, 0), ("r2", 0, 4, 0, 3)])


def test_high_cardinality_pivot_returns_all_columns_in_blocks(spark):
    long_df = spark.range(10_001).selectExpr("'r' AS row", "id", "id + 1 AS total")
    blocks = [
        block.first().asDict()
        for block in pivots.wide_blocks(long_df, "row", "id", "total")
    ]
    assert max(map(len, blocks)) == pivots.COLUMNS_PER_BLOCK + 1
    assert ChainMap(*blocks) == {"row": "r", **{str(n): n + 1 for n in range(10_001)}}


def test_joined_column_blocks_have_unique_column_names(table):
    rows = [
        ("r", "A", 1),
        ("r", "B", 2),
        (None, "a", 3),
        (None, "a.b", 4),
        ("r", "c", 5),
    ]
    long_df = table("row string, kind string, total int", rows)
    wide_df = pivots.join_column_blocks(
        list(pivots.wide_blocks(long_df, "row", "kind", "total", width=2))
    )
    assert wide_df.columns == ["row", "A", "B", "a_2", "a.b", "c"]
    assert_same_rows(wide_df, [("r", 1, 2, 0, 0, 5), (None, 0, 0, 3, 4, 0)])


def test_diff_ignores_only_differences_within_float_tolerance(table):
    pairs = {
        "close": (1.0, 1.0000009),
        "apart": (1.0, 1.000002),
        "both null": (None, None),
        "one null": (None, 0.0),
        "both nan": (nan, nan),
        "one nan": (nan, 0.0),
        None: (inf, inf),
    }
    schema = "key string, value double"
    left_df = table(
        schema, [*((key, pair[0]) for key, pair in pairs.items()), ("ours", None)]
    )
    right_df = table(
        schema, [*((key, pair[1]) for key, pair in pairs.items()), ("theirs", 1.0)]
    )
    verdicts = dict(
        diff_tables(left_df, right_df, ["key"]).select("key", "verdict").collect()
    )
    assert verdicts == {
        **dict.fromkeys(("apart", "one null", "one nan"), "differs"),
        "ours": "left_only",
        "theirs": "right_only",
    }
    assert diff_tables(left_df, left_df, ["key"]).isEmpty()
