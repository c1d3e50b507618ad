"""Range partitioning of rows into similarly sized ranges, without a global sort.

Boundaries are keys drawn from a hash-based sample. A row's range depends only on its values, so
it is deterministic across scans and task retries, and no checkpoint is needed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tallyhouse.functions.text import quote_name
from tallyhouse.operators.rows import with_columns_no_pushdown

# A range below MIN_RANGE_ROWS does not justify its own task. Ranges stay near or below
# TARGET_RANGE_ROWS until there are MAX_RANGES, which bounds the data collected or broadcast.
MIN_RANGE_ROWS = 5_000
TARGET_RANGE_ROWS = 2_000_000
MAX_RANGES = 32_768

_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class SortKey:
    """A column to sort by. A plain column name means ascending order with nulls first."""

    column: str
    descending: bool = False
    nulls_last: bool = False

    @classmethod
    def of(cls, key: "SortKey | str") -> "SortKey":
        """Convert a column name to a sort key, or return an existing sort key unchanged."""
        return cls(key) if isinstance(key, str) else key

    def order(self) -> Column:
        """Return the sort expression for ``orderBy``."""
        if self.descending:
            return (F.desc_nulls_last if self.nulls_last else F.desc_nulls_first)(
                self.column
            )
        return (F.asc_nulls_last if self.nulls_last else F.asc_nulls_first)(self.column)

    def rising_parts(self) -> list[str]:
        """Return SQL expressions whose ascending, nulls-first order matches this key's order."""
        quoted_name = quote_name(self.column)
        value_sql = f"~{quoted_name}" if self.descending else quoted_name
        return [f"{quoted_name} IS NULL", value_sql] if self.nulls_last else [value_sql]


def nulls_last(column: str) -> SortKey:
    """Return an ascending sort key with nulls last."""
    return SortKey(column, nulls_last=True)


def descending(column: str) -> SortKey:
    """Return a descending sort key with nulls last, for an integer column."""
    return SortKey(column, descending=True, nulls_last=True)


@dataclass(frozen=True)
class Ranges:
    """Rows tagged with ``_range``, a range ID that is non-decreasing in sort order.

    Attributes:
        rows: The tagged rows. Equal keys are in the same range.
        cuts: An array of boundary keys, where range r ends at element r. None for a single range.
    """

    rows: DataFrame
    cuts: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[SortKey],
        num_ranges: int | None = None,
        tail_size: int = 0,
    ) -> "Ranges":
        """Split ``df`` into about ``num_ranges`` ranges, by default based on its row count.

        If ``tail_size`` is set, ``_in_tail`` flags at least that many rows before each boundary.
        """
        boundaries = sample_range_boundaries(df, keys, num_ranges, tail_size)
        ranges = cls.at(df, keys, boundaries)
        if not (tail_size and boundaries):
            return ranges
        range_cols = {
            "_in_tail": F.expr("_range % 2 = 1"),
            "_range": F.expr("int(_range div 2)"),
        }
        return cls(
            ranges.rows.withColumns(range_cols),
            _boundaries_to_array(boundaries[1::2], _get_key_type(df, keys)),
        )

    @classmethod
    def at(
        cls, df: DataFrame, keys: Sequence[SortKey], boundaries: Sequence[str]
    ) -> "Ranges":
        """Split ``df`` at ``boundaries`` returned by :func:`sample_range_boundaries`.

        The boundaries may be sampled from another DataFrame with the same key types.
        """
        if not boundaries:
            return cls(df.withColumn("_range", F.lit(0)), None)
        key_struct = _build_key_struct(keys)
        key_type = _get_key_type(df, keys)
        # Binary search: each projection computes one bit of the range ID and embeds only its own
        # level of the search tree. Comparing whole structs keeps the generated code small enough
        # for the JVM to compile, even at the maximum depth.
        search_df = with_columns_no_pushdown(df, {"_key": key_struct}).withColumn(
            "_range", F.lit(0)
        )
        for bit in reversed(range(len(boundaries).bit_length())):
            pivots = _boundaries_to_array(
                boundaries[2**bit - 1 :: 2 ** (bit + 1)], key_type
            )
            next_bit = F.when(F.get(pivots, "_range") < F.col("_key"), 1).otherwise(0)
            search_df = search_df.withColumn("_range", F.expr("2 * _range") + next_bit)
        ranged_df = with_columns_no_pushdown(
            search_df.drop("_key"), {"_range": F.col("_range")}
        )
        return cls(ranged_df, _boundaries_to_array(boundaries, key_type))

    def in_cut_groups(self, by: Sequence[str]) -> DataFrame:
        """Return rows whose group may span a range boundary. ``by`` lists the leading sort keys."""
        if not by:
            return self.rows
        matches_boundary = " OR ".join(
            " AND ".join(
                f"{quote_name(c)} <=> get(_cuts, {boundary_index}).k{i}"
                for i, c in enumerate(by)
            )
            for boundary_index in ("_range - 1", "_range")
        )
        return (
            self.rows.withColumn("_cuts", self.cuts)
            .where(matches_boundary)
            .drop("_cuts")
        )


def sample_range_boundaries(
    df: DataFrame,
    order_by: Sequence[SortKey],
    num_ranges: int | None = None,
    tail_size: int = 0,
) -> list[str]:
    """Return evenly spaced keys from a bounded sample, sorted and serialized as JSON.

    If ``tail_size`` is set, each boundary is preceded by the key that many positions earlier in
    the sample. At least that many rows lie between the two.
    """
    if num_ranges == 1:
        return []
    keys_df = df.select(_build_key_struct(order_by).alias("key"))
    row_count = keys_df.count()
    if num_ranges is None:
        parallelism = keys_df.sparkSession.sparkContext.defaultParallelism
        target_ranges = max(4 * parallelism, math.ceil(row_count / TARGET_RANGE_ROWS))
        num_ranges = min(target_ranges, row_count // MIN_RANGE_ROWS)
    samples_per_range = max(_SAMPLES_PER_RANGE, 8 * tail_size)
    num_ranges = min(
        num_ranges, MAX_RANGES * _SAMPLES_PER_RANGE // samples_per_range, row_count
    )
    if num_ranges <= 1:
        return []

    sample_modulus = math.ceil(row_count / (num_ranges * samples_per_range))
    # Sort after a JSON round trip so the keys stay ordered even if serialization alters a value.
    round_tripped_key = F.from_json(F.to_json("key"), keys_df.schema[0].dataType)
    sample_df = keys_df.where(f"pmod(xxhash64(key), {sample_modulus}) = 0").agg(
        F.sort_array(F.collect_set(round_tripped_key)).alias("sample")
    )
    indices_sql = f"transform(sequence(1L, {num_ranges - 1}), i -> int(i * size(sample) div {num_ranges}))"
    serialize_sql = f"place -> (place, to_json(get(sample, place - {tail_size})), to_json(get(sample, place)))"
    boundaries, last_index = [], -1
    for index, tail_start, boundary in sample_df.selectExpr(
        f"transform({indices_sql}, {serialize_sql})"
    ).first()[0]:
        if boundary and index - tail_size > last_index:
            boundaries += [tail_start, boundary] if tail_size else [boundary]
            last_index = index
    return boundaries


def _get_key_type(df: DataFrame, keys: Sequence[SortKey]) -> DataType:
    return df.select(_build_key_struct(keys)).schema[0].dataType


def _boundaries_to_array(boundaries: Sequence[str], key_type: DataType) -> Column:
    return F.from_json(F.lit(f"[{','.join(boundaries)}]"), ArrayType(key_type))


def _build_key_struct(keys: Sequence[SortKey]) -> Column:
    parts = [part for key in keys for part in key.rising_parts()]
    return F.expr(
        f"struct({', '.join(f'{part} AS k{i}' for i, part in enumerate(parts))})"
    )
