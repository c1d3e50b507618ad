"""Tests that range-partitioned operators match native window functions for any number of ranges."""

from itertools import accumulate as running
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import (
    with_running_totals,
    find_first_exceeding_share,
    with_row_number,
)
from tallyhouse.operators.ranges import Ranges, SortKey, descending, nulls_last
from tests.support.comparison import assert_same_rows, collect_rows


@pytest.fixture
def rows(table):
    rng = Random(7)
    groups = ["hot"] * 6 + [None, None, "", "a", "B", "가", "\U0001f331", 'q"\\']
    return table(
        "id bigint, team string, level int, value bigint",
        [
            (
                n**3 - 1000,
                rng.choice(groups),
                rng.choice([None, -(2**31), 0, 1, 2**31 - 1]),
                rng.choice([None, None, -5, 1, 30]),
            )
            for n in rng.sample(range(300), 300)
        ],
    )


@pytest.mark.parametrize("by", [[], ["team"], ["team", "level"]])
@pytest.mark.parametrize("ranges", [1, 7, 300])
def test_running_totals_and_moving_averages_match_native_window(rows, by, ranges):
    window = Window.partitionBy(*by).orderBy("id")
    expected_df = rows.select(
        "*", F.sum("value").over(window), F.avg("value").over(window.rowsBetween(-3, 0))
    )
    result_df = with_running_totals(
        rows,
        ["id"],
        {"total": "value"},
        by=by,
        moving={"recent": F.avg("value")},
        preceding=3,
        ranges=ranges,
    )
    assert_same_rows(result_df, collect_rows(expected_df))


@pytest.mark.parametrize("ranges", [2, 33])
def test_row_number_respects_sort_direction_and_null_ordering(rows, ranges):
    window = Window.orderBy(F.desc_nulls_last("level"), F.asc_nulls_last("team"), "id")
    sort_keys = [descending("level"), nulls_last("team"), "id"]
    numbered_df = with_row_number(rows, sort_keys, "place", ranges=ranges)
    assert_same_rows(
        numbered_df, collect_rows(rows.select("*", F.row_number().over(window)))
    )


def test_tied_rows_get_distinct_row_numbers(spark):
    tied_df = spark.range(500).selectExpr("id % 3 AS key")
    row_numbers_df = with_row_number(tied_df, ["key"], "place", ranges=10).select(
        "place"
    )
    assert_same_rows(row_numbers_df, zip(range(1, 501)))


def test_hot_key_is_split_into_balanced_ranges(spark):
    skewed_df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS customer", "id"
    )
    partitioned_df = Ranges.of(skewed_df, [SortKey("customer"), SortKey("id")]).rows
    sizes = [size for _, size in partitioned_df.groupBy("_range").count().collect()]
    assert len(sizes) > 1
    assert max(sizes) < 2 * sum(sizes) / len(sizes)


@pytest.mark.parametrize(
    "values",
    [
        [1] * 40,
        [None, None, 5, -5] * 9 + [1, 1, 1, 1],
        [100, -100] + [1] * 38,
        [None] * 20 + [-1] * 20,
        [-10] + [0] * 39,
        [None] * 40,
    ],
)
def test_first_exceeding_share_handles_negative_and_null_values(table, values):
    non_null_rows = [
        (position, value) for position, value in enumerate(values) if value is not None
    ]
    totals = list(running(value for _, value in non_null_rows))
    exceeding_rows = [
        (*row, t, totals[-1])
        for row, t in zip(non_null_rows, totals)
        if 2 * t > totals[-1]
    ]
    df = table("id int, value bigint", enumerate(values))
    assert_same_rows(
        find_first_exceeding_share(df, ["id"], "value", ranges=6), exceeding_rows[:1]
    )
