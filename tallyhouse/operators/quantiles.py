"""Exact quantiles at any scale, and sketch-based approximate quantiles with a small rank error."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import quote_name
from tallyhouse.operators.counting import merge_group_id
from tallyhouse.operators.joins import join_group_aggregates, null_safe_join
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.rows import compact_partitions
from tallyhouse.workspace import materialize

RANK_ERROR = 0.0003
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Spark's built-in percentile holds all distinct values of a group in the memory of one task.
MAX_VALUES_IN_MEMORY = 200_000

# Monotonic log-scale bins, each 0.4% wide. They do not depend on the value range, and fewer than
# a million cover all doubles. The offset works because the log of a positive double exceeds -750.
_LOG_BIN_SQL = "if(value = 0, 0, floor(signum(value) * 256 * (ln(abs(value)) + 750)))"

_MEAN_SQL_TEMPLATE = """if(min(value) {over} = max(value) {over}, min(value) {over},
    sum(value * frequency) {over} / sum(if(value IS NULL, NULL, frequency)) {over}) AS mean"""
_MOMENT_AGGREGATES = (
    "sum(if(value IS NULL, 0, frequency)) AS size",
    "sum(if(value IS NULL, frequency, 0)) AS nulls",
    "sum(frequency * (value - mean) * (value - mean)) AS squares",
    "min(value) AS lowest",
    "max(value) AS highest",
)


@dataclass(frozen=True)
class Frequencies:
    """A frequency table of the values in each group.

    The table is built in a single scan with partial aggregation. Exact statistics can then be
    computed without rescanning the input, and a heavily skewed value collapses to one row.

    Attributes:
        table: The ``by`` columns, then ``value`` (null if missing) and ``frequency``.
        by: The grouping columns, at least one.
        size: An upper bound on the number of rows in ``table``.
        counted: The row count of the original input.
    """

    table: DataFrame
    by: tuple[str, ...]
    size: int
    counted: int

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], value_col: str = "value"
    ) -> "Frequencies":
        """Build the frequency table of a numeric column, which must not contain NaN."""
        counts = df.groupBy(*by, F.col(value_col).cast("double").alias("value")).agg(
            F.expr("count(*) AS frequency")
        )
        table = materialize(counts)
        size, input_count = table.selectExpr(
            "count(*)", "zeroifnull(sum(frequency))"
        ).first()
        return cls(table, tuple(by), size, input_count)

    def where(self, condition: Column) -> "Frequencies":
        """Filter the groups or values by a condition."""
        return replace(self, table=self.table.where(condition))

    def regrouped(self, by: Sequence[str]) -> "Frequencies":
        """Regroup by the ``by`` columns, merging groups that share their values."""
        return replace(self, by=tuple(by))

    def filled(self, fill_values: DataFrame, fill_col: str) -> "Frequencies":
        """Impute each group's nulls with ``fill_col`` from its row in ``fill_values``."""
        join_keys = [name for name in fill_values.columns if name != fill_col]
        joined = join_group_aggregates(self.table, fill_values, join_keys)
        return replace(
            self, table=joined.withColumn("value", F.coalesce("value", fill_col))
        )

    def describe(
        self,
        probabilities: Mapping[str, float],
        *,
        in_memory: int = MAX_VALUES_IN_MEMORY,
    ) -> DataFrame:
        """Compute summary statistics and :meth:`quantiles` for each group with non-null values.

        The statistics are ``mean``, ``size``, ``nulls`` (the excluded null count), ``squares``,
        ``lowest`` and ``highest``. ``squares`` is the sum of squared deviations from the mean. It
        is computed in a second pass, so it is numerically stable and exactly 0 for constant values.
        """
        moments = map(F.expr, _MOMENT_AGGREGATES)
        if self.size > in_memory:
            means = self._known.groupBy(*self.by).agg(
                F.expr(_MEAN_SQL_TEMPLATE.format(over=""))
            )
            grouped = join_group_aggregates(
                self.table, means, self.by, "inner"
            ).groupBy(*self.by, "mean")
            quantiles = _compute_quantiles_by_rank(self._known, self.by, probabilities)
            return null_safe_join(grouped.agg(*moments), quantiles, self.by)
        mean_sql = _MEAN_SQL_TEMPLATE.format(
            over=f"OVER (PARTITION BY {', '.join(map(quote_name, self.by))})"
        )
        with_mean = self.table.selectExpr("*", mean_sql).where("mean IS NOT NULL")
        aggregated = with_mean.groupBy(*self.by, "mean").agg(
            *moments, _exact_percentiles(probabilities)
        )
        return _expand_quantile_columns(aggregated, probabilities)

    def quantiles(
        self,
        probabilities: Mapping[str, float],
        *,
        in_memory: int = MAX_VALUES_IN_MEMORY,
    ) -> DataFrame:
        """Compute exact, linearly interpolated quantiles for each group with non-null values.

        ``probabilities`` maps each output column name to its probability. Tables with more than
        ``in_memory`` rows use distributed ranking.
        """
        if self.size > in_memory:
            return _compute_quantiles_by_rank(self._known, self.by, probabilities)
        aggregated = self._known.groupBy(*self.by).agg(
            _exact_percentiles(probabilities)
        )
        return _expand_quantile_columns(aggregated, probabilities)

    @property
    def _known(self) -> DataFrame:
        return self.table.where("value IS NOT NULL")


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate quantiles for each group with non-null values, using fixed-size KLL sketches.

    Each estimate is an observed value. Its normalized rank error is within ``rank_error`` with
    about 99% confidence, and practically never reaches three times that bound.
    """
    # Derive the sketch size k from the KLL rank error formula published by Apache DataSketches.
    sketch_size = math.ceil((2.296 / rank_error) ** (1 / 0.9723))
    sketches = (
        df.dropna(subset=[value_col])
        .select(*by, F.col(value_col).cast("double").alias("_value"), merge_group_id())
        .groupBy(*by, "_merge_group")
        .agg(F.expr(f"kll_sketch_agg_double(_value, {sketch_size}) AS sketch"))
    )
    merge_sql = f"kll_merge_agg_double(sketch, {sketch_size})"
    aggregated = sketches.groupBy(*by).agg(
        F.expr(
            f"kll_sketch_get_quantile_double({merge_sql}, {_to_sql_array(probabilities)}) AS _found"
        )
    )
    return _expand_quantile_columns(aggregated, probabilities)


def _to_sql_array(probabilities: Mapping[str, float]) -> str:
    return f"array({', '.join(f'{p!r}d' for p in probabilities.values())})"


def _exact_percentiles(probabilities: Mapping[str, float]) -> Column:
    return F.expr(
        f"percentile(value, {_to_sql_array(probabilities)}, frequency) AS _found"
    )


def _expand_quantile_columns(
    df: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    columns = {name: F.expr(f"_found[{i}]") for i, name in enumerate(probabilities)}
    return df.withColumns(columns).drop("_found")


def _compute_quantiles_by_rank(
    non_null_df: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Interpolate between the two values around each quantile position, sorting only their bins."""
    positions = {name: f"({p!r}d * (_size - 1))" for name, p in probabilities.items()}
    binned = non_null_df.withColumn("_bin", F.expr(_LOG_BIN_SQL))

    group_window = Window.partitionBy(*by)
    contains_quantile = " OR ".join(
        f"(_below <= ceil({pos}) AND floor({pos}) < _below + _rows)"
        for pos in positions.values()
    )
    target_bins = (
        binned.groupBy(*by, "_bin")
        .agg(F.expr("sum(frequency) AS _rows"))
        .withColumn(
            "_below", F.sum("_rows").over(group_window.orderBy("_bin")) - F.col("_rows")
        )
        .withColumn("_size", F.sum("_rows").over(group_window))
        .where(contains_quantile)
    )
    # All values may fall into a single bin, so the candidates also need distributed ranking.
    candidates = materialize(
        compact_partitions(
            join_group_aggregates(binned, target_bins, [*by, "_bin"], "inner")
        )
    )
    ranked = with_running_totals(
        candidates, ["value"], {"_upto": "frequency"}, by=[*by, "_bin"]
    )

    def build_interpolation_sql(pos: str) -> str:
        lower = f"min(value) FILTER (WHERE _below + _upto > floor({pos}))"
        upper = f"min(value) FILTER (WHERE _below + _upto > ceil({pos}))"
        weight = f"max({pos} - floor({pos}))"
        return f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"

    columns = [
        F.expr(build_interpolation_sql(pos)).alias(name)
        for name, pos in positions.items()
    ]
    return ranked.groupBy(*by).agg(*columns)
