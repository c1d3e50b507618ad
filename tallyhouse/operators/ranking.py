"""Top-k lists and ranked summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def rank_summary(
    summary_df: DataFrame, order_by: Order, *, by: Order = ()
) -> DataFrame:
    """Add a 1-based rank, ``place``, to a low-cardinality summary, such as one row per region.

    Each group is sorted in a single task. If the row count grows with the input, use
    :func:`top_per_group` or :func:`tallyhouse.operators.ordering.with_row_number`.
    """
    window = Window.partitionBy(*by).orderBy(*order_by)
    return summary_df.withColumn("place", F.row_number().over(window))


def top(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. Each task emits only its local top ``k``."""
    return rank_summary(df.orderBy(*order_by).limit(k), order_by)


def top_per_group(df: DataFrame, by: Order, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles ``k`` rows per task.
    This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    return rank_summary(df, order_by, by=by).where(f"place <= {k:d}")
