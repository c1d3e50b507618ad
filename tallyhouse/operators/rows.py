"""Row-level helpers that control Spark's query plan and partitioning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sizing import fills_the_cluster, get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def get_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it matches no column in ``dfs``, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns so that a downstream filter does not recompute them.

    Catalyst pushes a filter below a projection by inlining the expression at every reference to
    the column. It does not do this for the output of a generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )


def repartition_for_parallelism(
    df: DataFrame, *keys: str, origin: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` across all cores, before work that costs far more than a shuffle.

    A small input may span only a few files or row groups. A large input is not shuffled. For rows
    exploded from another DataFrame, pass it as ``origin`` to use its size instead.
    """
    if fills_the_cluster(df if origin is None else origin):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid writing many small files."""
    return df.hint("rebalance")


def explode_by_count(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Explode each row into ``count`` rows, numbered from 1 in ``index_col``.

    Rows with a count below 1 are dropped.
    """
    return df.withColumn(
        index_col, F.explode(F.when(count > 0, F.sequence(F.lit(1), count)))
    )


def replicate_rows(
    df: DataFrame, count_col: str, *, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Copies are generated in chunks distributed across tasks, so the count can be very large.
    """
    chunks = explode_by_count(df, F.ceil(F.col(count_col) / chunk), "_chunk")
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunk_size = F.least(F.col(count_col) - (F.col("_chunk") - 1) * chunk, F.lit(chunk))
    replicated = explode_by_count(
        chunks.repartition(num_partitions, *chunks.columns), chunk_size, "_copy"
    )
    return replicated.drop(count_col, "_chunk", "_copy")
