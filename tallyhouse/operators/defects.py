"""Deterministic injection of data quality defects, for testing cleaning and validation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.draws import DeterministicRandom


@dataclass(frozen=True)
class Defect:
    """A data quality defect to inject into one column.

    Attributes:
        flag: The name of the new boolean column that marks the affected rows.
        column: The column to corrupt.
        rate: The probability that a row is affected.
        spoil: Returns the corrupted value, given the original value and the random generator.
    """

    flag: str
    column: str
    rate: float
    spoil: Callable[[Column, DeterministicRandom], Column]


def blank(flag: str, column: str, rate: float) -> Defect:
    """Return a defect that replaces the value with null."""
    return Defect(flag, column, rate, lambda value, rng: F.lit(None))


def outlier_defect(flag: str, column: str, rate: float, low: int, high: int) -> Defect:
    """Return a defect that replaces the value with a random integer from ``low`` to ``high``."""
    return Defect(
        flag, column, rate, lambda value, rng: rng.integer(f"{flag} to", low, high)
    )


def negative_value_defect(flag: str, column: str, rate: float) -> Defect:
    """Return a defect that makes the value negative."""
    return Defect(flag, column, rate, lambda value, rng: -F.abs(value))


def inject(
    df: DataFrame, rng: DeterministicRandom, defects: Sequence[Defect]
) -> DataFrame:
    """Apply each defect to an independent random subset of rows and add its flag column.

    Every defect receives the original value. If several affect the same cell, the last one in
    ``defects`` takes precedence.
    """
    flagged_df = df.withColumns({d.flag: rng.chance(d.flag, d.rate) for d in defects})
    corrupted_columns: dict[str, Column] = {}
    for defect in defects:
        original = F.col(defect.column)
        corrupted = F.when(F.col(defect.flag), defect.spoil(original, rng))
        corrupted_columns[defect.column] = corrupted.otherwise(
            corrupted_columns.get(defect.column, original)
        )
    return flagged_df.withColumns(corrupted_columns)
