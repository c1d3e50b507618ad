"""Exact counts by dimension, and sketch-based heavy hitters and distinct counts."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_MERGE_GROUPS = 256


def count_by_dimensions(
    df: DataFrame, dimensions: Mapping[str, Column], name: str
) -> DataFrame:
    """Count rows by each of several string expressions separately, in one batch or streaming pass.

    The result has ``dimension``, ``label`` and the count as ``name``. The 'total' dimension has an
    empty label and counts all rows. For batch input it is present even if the input is empty.
    """
    labels = F.array(F.lit(""), *dimensions.values())
    weighted_df = df.select(labels.alias("labels"), F.expr("1L AS weight"))
    if not df.isStreaming:
        weighted_df = weighted_df.union(df.sparkSession.sql("VALUES (array(''), 0L)"))
    # Group by dimension index and resolve the names afterwards, to keep the grouping keys small.
    counts = (
        weighted_df.selectExpr("posexplode(labels) AS (number, label)", "weight")
        .groupBy("number", "label")
        .agg(F.sum("weight").alias(name))
    )
    dimension = F.get(F.lit(["total", *dimensions]), "number")
    return counts.select(dimension.alias("dimension"), "label", name)


def find_heavy_hitters(
    df: DataFrame, key: Column, min_share: float, error_share: float
) -> DataFrame:
    """Find the frequent values of a non-null ``key`` in one scan with bounded memory.

    The result has ``item`` and ``estimate``. It includes every value that occurs in at least
    ``min_share`` of the rows and none that occurs in less than ``min_share - error_share``. The
    error of each estimate is at most ``error_share`` of the row count.
    """
    if not 0 < error_share < min_share <= 1:
        raise ValueError("Expected 0 < error_share < min_share <= 1")
    # A frequent-items sketch with m counters has an error below 4 / m of the row count. Size it
    # for half the error budget, and put the threshold in the middle of the tolerance interval.
    num_counters = math.ceil(8 / error_share)
    threshold = min_share - error_share / 2
    top_k = math.ceil(1 / (min_share - error_share))
    sketches = (
        df.select(key.alias("item"), merge_group_id())
        .groupBy("_merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(item, {max(num_counters, top_k)}) AS sketch"
            ),
            F.expr("count(*) AS total"),
        )
    )
    # Group by a constant so that an empty input, which has no sketch to merge, yields no row.
    merged_sketch = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max(num_counters, top_k)}) AS sketch"),
        F.expr("sum(total) AS total"),
    )
    return (
        merged_sketch.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .where(f"count >= {threshold!r}d * total")
        .selectExpr("item", "count AS estimate")
    )


def estimate_distinct_counts(
    df: DataFrame, by: str, value: Column, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct non-null values per group and overall, in one scan.

    The result has ``is_total``, the group column, ``row_count`` and ``estimate``. Each group uses
    a HyperLogLog sketch of 2^``precision`` registers (a standard error of 0.8% by default), and
    the total is their union. The total row is present even for an empty input.
    """
    sketches = (
        df.select(by, value.alias("_value"), merge_group_id())
        .groupBy(by, "_merge_group")
        .agg(
            F.hll_sketch_agg("_value", precision).alias("sketch"),
            F.expr("count(*) AS row_count"),
        )
    )
    rollup_sketches = sketches.selectExpr(
        f"stack(2, false, {by}, true, NULL) AS (is_total, {by})", "sketch", "row_count"
    ).union(df.sparkSession.sql("VALUES (true, NULL, NULL, 0L)"))
    return rollup_sketches.groupBy("is_total", by).agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"),
    )


def merge_group_id() -> Column:
    """Return ``_merge_group``, the grouping key for the first stage of a two-stage sketch merge.

    Without it, a single task would have to merge a sketch from every input partition.
    """
    return F.expr(f"spark_partition_id() % {_NUM_MERGE_GROUPS} AS _merge_group")
