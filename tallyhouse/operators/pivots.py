"""Pivot tables in long and wide format."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import quote_name
from tallyhouse.operators.joins import cross_join_distinct_values, null_safe_join

COLUMNS_PER_BLOCK = 1_000


def pivot_sum(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    aliases: Mapping[Any, str],
    value: Column,
) -> DataFrame:
    """Sum ``value`` into one column per ``pivot_col`` value, selected and named by ``aliases``.

    Empty cells are 0. Conditional aggregation takes one shuffle where Spark's ``pivot`` needs two,
    but it evaluates every column's condition on every row, so it suits only a few dozen columns.
    """
    column, zero = F.col(pivot_col), F.lit(0)
    agg_exprs = [
        F.coalesce(F.sum(F.when(column == pivot_value, value)), zero).alias(alias)
        for pivot_value, alias in aliases.items()
    ]
    return df.groupBy(*by).agg(*agg_exprs)


def fill_missing_cells(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Zero-fill missing ``index_col`` and ``pivot_col`` combinations in a long-format table."""
    zeros = cross_join_distinct_values(
        df.select(index_col).distinct(), df, pivot_col
    ).withColumn(value_col, F.lit(0))
    combined = df.select(index_col, pivot_col, value_col).unionByName(zeros)
    return combined.groupBy(index_col, pivot_col).agg(F.sum(value_col).alias(value_col))


def pivot_wider(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot from long to wide format, with one column per non-null value of ``pivot_col``.

    Spark column names are case-insensitive, so colliding names get a suffix such as ``_2``.
    """
    return join_column_blocks(list(wide_blocks(df, index_col, pivot_col, value_col)))


def wide_blocks(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    width: int = COLUMNS_PER_BLOCK,
) -> Iterator[DataFrame]:
    """Yield the :func:`pivot_wider` result in blocks of ``index_col`` plus up to ``width`` columns.

    Pivot values are collected one block at a time. The input is rescanned for every block.
    """
    remaining = df.select(pivot_col).dropna().distinct()
    while True:
        collected = [
            value
            for (value,) in remaining.orderBy(pivot_col).limit(width + 1).collect()
        ]
        pivot_values = collected[:width]
        if not pivot_values:
            yield df.select(index_col).distinct()
            return
        pivoted = df.groupBy(index_col).pivot(pivot_col, pivot_values).sum(value_col)
        yield pivoted.toDF(
            *_make_unique_column_names([index_col, *pivot_values])
        ).fillna(0)
        if len(collected) <= width:
            return
        remaining = (
            df.select(pivot_col).where(F.col(pivot_col) > pivot_values[-1]).distinct()
        )


def join_column_blocks(blocks: Sequence[DataFrame]) -> DataFrame:
    """Join the blocks of a wide table on their first column."""
    if len(blocks) == 1:
        return blocks[0]
    index_col = blocks[0].columns[0]
    struct_blocks = [
        block.selectExpr(f"{quote_name(index_col)} AS _down", f"struct(*) AS block{i}")
        for i, block in enumerate(blocks)
    ]
    value_cols = [
        (i, name) for i, block in enumerate(blocks) for name in block.columns[1:]
    ]
    joined = reduce(
        lambda left, right: null_safe_join(left, right, ["_down"]), struct_blocks
    )
    flattened = joined.selectExpr(
        "_down", *(f"block{i}.{quote_name(name)}" for i, name in value_cols)
    )
    return flattened.toDF(
        *_make_unique_column_names([index_col, *(name for _, name in value_cols)])
    )


def _make_unique_column_names(values: Sequence[Any]) -> list[str]:
    used_names: dict[str, str] = {}
    for value in values:
        base_name = str(value) or "_"
        name, suffix = base_name, 1
        while name.casefold() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names[name.casefold()] = name
    return list(used_names.values())
