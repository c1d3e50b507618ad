"""Filling gaps and taming outliers without losing a row."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import clip
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.quantiles import (
    RANK_ERROR,
    Frequencies,
    approximate_quantiles,
)
from tallyhouse.workspace import materialize

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_FACTOR = 1.5

_MEDIAN_QUANTILE = {"median": 0.5}
_OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}


@dataclass(frozen=True)
class CleaningConfig:
    """What to repair in a table whose numeric columns hold finite doubles or null.

    The order matters: the medians still see the outliers, and the quartiles see the filled values.

    Attributes:
        fill: The column whose nulls take the median of their group.
        fill_by: The column that forms those groups. Rows where it is null are not filled.
        winsorize: The columns to clip to the Tukey fences of the whole table.
        iqr_factor: How many interquartile ranges the fences lie outside the quartiles.
    """

    fill: str
    fill_by: str
    winsorize: Sequence[str]
    iqr_factor: float = IQR_FACTOR

    def learn(self, rows: DataFrame) -> "CleaningLimits":
        """Find the exact medians and fences with a single scan of ``rows``.

        Filling only moves the frequency of null onto a median, so the quartiles after filling
        come from the same frequency table as the medians.
        """
        measures = list(dict.fromkeys([self.fill, *self.winsorize]))
        group = F.when(F.col("subject") == self.fill, F.col(self.fill_by))
        cells = rows.unpivot(self.fill_by, measures, "subject", "value")
        counts = Frequencies.of(
            cells.withColumn(self.fill_by, group), ["subject", self.fill_by]
        )

        grouped = counts.where(F.isnotnull(self.fill_by)).regrouped([self.fill_by])
        medians = materialize(grouped.quantiles(_MEDIAN_QUANTILE))
        clipped = counts.where(F.col("subject").isin(*self.winsorize)).filled(
            medians, "median"
        )
        quartiles = clipped.regrouped(["subject"]).quantiles(_OUTER_QUARTILES)
        return self._limits(medians, quartiles, lambda: counts.counted // len(measures))

    def estimate(
        self, rows: DataFrame, rank_error: float = RANK_ERROR
    ) -> "CleaningLimits":
        """Estimate the medians and fences with two scans that shuffle only small sketches."""
        known = rows.dropna(subset=[self.fill_by])
        medians = materialize(
            approximate_quantiles(
                known,
                [self.fill_by],
                self.fill,
                _MEDIAN_QUANTILE,
                rank_error=rank_error,
            )
        )
        filled = _impute_median(rows, self.fill, medians, self.fill_by)
        cells = filled.unpivot([], list(self.winsorize), "subject", "value")
        quartiles = approximate_quantiles(
            cells, ["subject"], "value", _OUTER_QUARTILES, rank_error=rank_error
        )
        return self._limits(medians, quartiles, rows.count)

    def _limits(
        self, medians: DataFrame, quartiles: DataFrame, rows_seen: Callable[[], int]
    ) -> "CleaningLimits":
        reach = f"{self.iqr_factor!r}d * (q3 - q1)"
        fences = quartiles.selectExpr(
            "*", f"q1 - {reach} AS low", f"q3 + {reach} AS high"
        )
        return CleaningLimits(self, medians, fences, rows_seen)


@dataclass(frozen=True)
class CleaningLimits:
    """What a recipe has learned. It can be applied to the same rows or to later ones.

    Attributes:
        medians: The group column and ``median``, for each group that has values.
        fences: ``subject``, ``q1``, ``q3``, ``low`` and ``high``, for each clipped column that has
            values.
        rows_seen: Counts the rows that were learned from. For exact limits this runs no job.
    """

    recipe: CleaningConfig
    medians: DataFrame
    fences: DataFrame
    rows_seen: Callable[[], int]

    def apply(
        self, rows: DataFrame, floors: Mapping[str, float] | None = None
    ) -> DataFrame:
        """Fill and clip ``rows``. Values that cannot be filled stay null.

        ``floors`` gives clipped columns a least value that the business allows, since a lower
        fence may well be negative.
        """
        clipped = {}
        for fence in self.fences.collect():
            floor = (floors or {}).get(fence.subject, -math.inf)
            limits = max(fence.low, floor), max(fence.high, floor)
            clipped[fence.subject] = clip(F.col(fence.subject), *limits)
        return _impute_median(
            rows, self.recipe.fill, self.medians, self.recipe.fill_by
        ).withColumns(clipped)


def _impute_median(
    rows: DataFrame, column: str, medians: DataFrame, by: str
) -> DataFrame:
    joined = lookup(rows, medians.withColumnRenamed("median", "_median"), by)
    return joined.withColumn(column, F.coalesce(column, "_median")).drop("_median")
