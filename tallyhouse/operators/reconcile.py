"""Finding where two versions of a keyed table disagree."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-6


def differences(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare two tables that have the same columns and one row per key. Null matches null.

    The result has a row for each key on which they disagree: the keys, a ``verdict`` of
    'left_only', 'right_only' or 'differs', and the other columns of both sides as ``left_NAME``
    and ``right_NAME``. Floats agree when they are at most ``tolerance`` apart.
    """
    types = {name: data_type for name, data_type in left.dtypes if name not in keys}

    def agrees(name: str) -> Column:
        ours = F.col(f"left_{name}")
        theirs = F.col(f"right_{name}")
        same = ours.eqNullSafe(theirs)
        if types[name] in ("double", "float"):
            return same | (F.abs(ours - theirs) <= tolerance).eqNullSafe(True)
        return same

    verdict = (
        F.when(F.isnull("_in_right"), "left_only")
        .when(F.isnull("_in_left"), "right_only")
        .when(~reduce(and_, map(agrees, types), F.lit(True)), "differs")
    )
    sides = [f"{side}_{name}" for side in ("left", "right") for name in types]
    return (
        _side_by_side(left, right, keys)
        .select(*keys, verdict.alias("verdict"), *sides)
        .where("verdict IS NOT NULL")
    )


def _side_by_side(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    def prefixed(rows: DataFrame, side: str) -> DataFrame:
        renamed = rows.toDF(*(f"{side}_{name}" for name in rows.columns))
        return renamed.withColumn(f"_in_{side}", F.lit(True))

    same_key = [F.col(f"left_{key}").eqNullSafe(F.col(f"right_{key}")) for key in keys]
    joined = prefixed(left, "left").join(prefixed(right, "right"), same_key, "full")
    return joined.withColumns(
        {key: F.coalesce(f"left_{key}", f"right_{key}") for key in keys}
    )
