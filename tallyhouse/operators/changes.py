"""Updates, identity keys and upserts, implemented as DataFrame transformations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.ranges import SortKey
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.sizing import fits_broadcast


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns in rows where ``condition`` is true. All expressions use pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with default values. As with SQL defaults, explicit nulls stay null."""
    return df.withColumns({k: v for k, v in defaults.items() if k not in df.columns})


def fill_nulls(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Replace nulls in existing columns with defaults, for data where null means "not supplied"."""
    return df.withColumns(
        {k: F.coalesce(k, v) for k, v in defaults.items() if k in df.columns}
    )


def with_identity(
    new_df: DataFrame,
    existing_df: DataFrame,
    column: str,
    order_by: Sequence[SortKey | str],
) -> DataFrame:
    """Assign sequential keys in ``column``, starting after the maximum existing key or at 1."""
    max_key = existing_df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]
    return with_row_number(new_df, order_by, column).withColumn(
        column, F.col(column) + max_key
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Insert rows with new keys and fully overwrite rows with matching keys, even with nulls.

    Keys must be unique and non-null in both tables. The columns in ``keep`` are set on insert
    only. If the changed keys are small enough to broadcast, only the affected rows are shuffled.
    """
    if not fits_broadcast(changes_df.select(*keys)):
        return _merge(target_df, changes_df, keys, keep)
    changed_keys = F.broadcast(changes_df.select(*keys))
    matched_df = target_df.join(changed_keys, list(keys), "left_semi")
    unmatched_df = target_df.join(changed_keys, list(keys), "left_anti")
    return (
        _merge(matched_df, changes_df, keys, keep)
        .unionByName(unmatched_df)
        .select(*target_df.columns)
    )


def _merge(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    value_columns = [name for name in target_df.columns if name not in keys]
    old_df = target_df.select(*keys, F.struct(*value_columns).alias("_old"))
    new_df = changes_df.select(*keys, F.struct(*value_columns).alias("_new"))
    prefer_new = F.coalesce("_new", "_old")
    prefer_old = F.coalesce("_old", "_new")
    merged_columns = {
        name: (prefer_old if name in keep else prefer_new)[name]
        for name in value_columns
    }
    return (
        old_df.join(new_df, list(keys), "full")
        .withColumns(merged_columns)
        .select(*target_df.columns)
    )
