"""Skew-resistant joins for data in which one key holds a large share of the rows.

A side is broadcast only after its size has been checked. Above the broadcast threshold, a single
shuffle join is used and only the hot keys are salted. Adaptive query execution handles any
remaining skew.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import check
from tallyhouse.functions.text import quote_name
from tallyhouse.operators.counting import find_heavy_hitters
from tallyhouse.operators.rows import explode_by_count, get_unique_column_name
from tallyhouse.sizing import fits_broadcast, get_shuffle_partitions
from tallyhouse.workspace import materialize

# A key with at least this share of the rows is always treated as hot, and a key with less than
# half this share never is. This limits the number of hot keys to 1,000.
HOT_KEY_SHARE = 0.002

VALUES_PER_BLOCK = 10_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    *,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a stored lookup table that is unique on ``key``. Null keys never match.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. Select only the required columns of
    ``lookup_df``, since its size determines the join strategy. When chaining lookups, pass the
    key's source DataFrame as ``origin`` so that hot key detection does not run the earlier joins.
    """
    keys = [key] if isinstance(key, str) else list(key)
    joined = _salted_join(
        df, lookup_df, keys, lambda left, right, on: left.join(right, on, how), origin
    )
    return joined.select(
        *map(quote_name, dict.fromkeys([*df.columns, *joined.columns]))
    )


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join an aggregate with one row per group to ``df``, using null-safe key equality.

    Spark usually overestimates the size of an aggregate by far, so one that appears too large to
    broadcast is materialized first to get its actual size.
    """
    if not fits_broadcast(agg_df):
        agg_df = materialize(agg_df)
    return _salted_join(
        df,
        agg_df,
        [*keys],
        lambda left, right, on: null_safe_join(left, right, on, how),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Assumes no key has many rows to shuffle."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote_name(key)} <=> {quote_name(alias)}"
        for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def with_global_aggregates(df: DataFrame, agg_df: DataFrame) -> DataFrame:
    """Add a single-row aggregate's columns to every row, using a scalar subquery, not a join."""
    subquery = agg_df.select(F.struct("*")).scalar()
    return df.withColumn("_overall", subquery).select(*df.columns, "_overall.*")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add per-group SQL aggregates to each row, for when there are too many groups to broadcast.

    Only non-hot keys use a window. Hot keys are aggregated and broadcast instead, so their rows
    are never shuffled to a single task.
    """
    agg_exprs = [F.expr(sql).alias(name) for name, sql in aggregates.items()]

    def join_broadcast_aggregates(input_df: DataFrame) -> DataFrame:
        return null_safe_join(
            input_df, F.broadcast(input_df.groupBy(*keys).agg(*agg_exprs)), keys
        )

    if fits_broadcast(df):
        return join_broadcast_aggregates(df)
    hot_df, non_hot_df = split_hot_keys(df, keys)
    window = Window.partitionBy(*keys)
    window_exprs = {name: F.expr(sql).over(window) for name, sql in aggregates.items()}
    return join_broadcast_aggregates(hot_df).union(non_hot_df.withColumns(window_exprs))


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with hot keys and all other rows. Scans the key columns once."""
    is_hot = build_hot_key_predicate(df, keys)
    return df.where(is_hot), df.where(~is_hot)


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching the hot keys of ``df``, detected with a frequency sketch.

    The predicate only selects how a key is processed, so sketch error never affects results.
    """
    dtypes = dict(df.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({quote_name(k)} AS {dtypes[k]})' for k in keys)})"
    heavy_hitters = find_heavy_hitters(
        df, F.expr(key_hash), HOT_KEY_SHARE, HOT_KEY_SHARE / 2
    ).collect()
    hash_literals = ", ".join(f"{row.item}L" for row in heavy_hitters)
    return F.expr(f"{key_hash} IN ({hash_literals})" if heavy_hitters else "false")


def semi_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Return the parents whose ``key`` occurs at least once in ``children``."""
    return parents.join(children.select(key).distinct(), key, "left_semi")


def anti_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Return the parents whose ``key`` does not occur in ``children``. Null keys never match."""
    return parents.join(children.select(key).distinct(), key, "left_anti")


def right_join_parents(
    parents: DataFrame, children: DataFrame, key: str, child_key: str
) -> DataFrame:
    """Right join ``parents`` to ``children``, with the parent columns first.

    The child's ``key`` is renamed to ``child_key``. The parent's ``key`` is null for orphan rows.
    """
    keyed_parents = parents.withColumn(child_key, F.col(key))
    keyed_children = children.withColumnRenamed(key, child_key)
    return lookup(keyed_children, keyed_parents, child_key).select(
        *parents.columns, *keyed_children.columns
    )


def full_join(
    parents: DataFrame, children: DataFrame, key: str, child_key: str
) -> DataFrame:
    """Full outer join by unioning :func:`right_join_parents` with the unmatched parents.

    Spark's built-in full outer join supports neither broadcasting nor splitting skewed partitions.
    """
    right_joined = right_join_parents(parents, children, key, child_key)
    return right_joined.unionByName(
        anti_join(parents, children, key), allowMissingColumns=True
    )


@dataclass(frozen=True)
class AuditedLookupResult:
    """The result of a lookup and the row counts used to validate it."""

    rows: DataFrame
    rows_before: int
    rows_after: int
    unmatched: int


def audited_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> AuditedLookupResult:
    """Left join ``lookup_df`` to ``df``, and raise an error if the row count changes."""
    rows_before = df.count()
    joined = lookup(df, lookup_df.withColumn("_found", F.lit(True)), key)
    rows_after, rows_matched = joined.selectExpr("count(*)", "count(_found)").first()
    check(
        rows_after == rows_before,
        f"The lookup on {key} turned {rows_before} rows into {rows_after}",
    )
    return AuditedLookupResult(
        joined.drop("_found"), rows_before, rows_after, rows_after - rows_matched
    )


def cross_join_distinct_values(
    df: DataFrame, source: DataFrame, column: str, *, block_size: int = VALUES_PER_BLOCK
) -> DataFrame:
    """Cross join ``df`` with the distinct non-null values of ``column`` in ``source``.

    The values are counted first. Up to ``block_size`` values are sent to every task as one array
    and exploded there, which avoids shuffling ``df``. Larger sets are hashed into blocks of about
    that size and joined to ``df`` with a salted equi-join.
    """
    values = materialize(source.select(column).dropna().distinct())
    num_blocks = math.ceil(values.count() / block_size)
    values_array = F.collect_list(column).alias("_values")
    if num_blocks <= 1:
        with_values = df.withColumn("_values", values.agg(values_array).scalar())
    else:
        num_salts = get_shuffle_partitions(df.sparkSession)
        block_id = (F.pmod(F.xxhash64(column), num_blocks) + 1).alias("_block")
        salted_blocks = explode_by_count(
            values.groupBy(block_id).agg(values_array), F.lit(num_salts), "_salt"
        )
        salted_df = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*df.columns), num_salts) + 1
        )
        with_values = explode_by_count(salted_df, F.lit(num_blocks), "_block").join(
            salted_blocks.hint("merge"), ["_block", "_salt"]
        )
    return with_values.select(*df.columns, F.explode("_values").alias(column))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    join_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Broadcast ``lookup_df`` if it fits. Otherwise shuffle, replicating its hot keys per salt."""
    if fits_broadcast(lookup_df):
        return join_fn(df, F.broadcast(lookup_df), keys)
    is_hot = build_hot_key_predicate(df if origin is None else origin, keys)
    salt_col = get_unique_column_name("_salt", df, lookup_df)
    num_salts = get_shuffle_partitions(df.sparkSession)
    # Salting by partition id distributes even identical rows and is stable across task retries.
    salted_df = df.withColumn(
        salt_col, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return join_fn(
        salted_df,
        lookup_df.withColumn(salt_col, F.explode(salt_values)),
        [*keys, salt_col],
    ).drop(salt_col)
