"""Analysis of cleaned orders. Sums ignore null amounts and default to 0 if all are null."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import AuditedLookupResult, audited_lookup
from tallyhouse.operators.quantiles import Frequencies
from tallyhouse.operators.ranking import rank_summary
from tallyhouse.sources.inline import create_inline_table

logger = logging.getLogger(__name__)

HIGH_VALUE_THRESHOLD = 1_000_000


def summarize_by_category(orders_df: DataFrame) -> DataFrame:
    """Return the count, mean, exact median and total of amounts per category, ranked by total."""
    frequencies = Frequencies.of(
        orders_df.where("category IS NOT NULL"), ["category"], "amount"
    )
    totals_df = frequencies.table.groupBy("category").agg(
        F.expr("sum(if(value IS NULL, 0, frequency)) AS order_count"),
        F.expr("coalesce(sum(value * frequency), 0) AS total_amount"),
    )
    summary_df = totals_df.join(
        frequencies.quantiles({"median": 0.5}), "category", "left"
    )
    return rank_summary(summary_df, [F.desc("total_amount"), "category"]).selectExpr(
        "category",
        "place",
        "order_count",
        "bround(try_divide(total_amount, order_count), 1) AS mean_amount",
        "bround(median, 1) AS median_amount",
        "total_amount",
    )


def aggregate_revenue(orders_df: DataFrame) -> DataFrame:
    """Return ``revenue`` for each region and category pair present in the orders."""
    return (
        orders_df.where("category IS NOT NULL")
        .groupBy("region", "category")
        .agg(F.expr("coalesce(sum(amount), 0) AS revenue"))
    )


def join_managers(
    orders_df: DataFrame, managers: Mapping[str, str]
) -> AuditedLookupResult:
    """Left join each region's ``manager`` and verify that the row count is unchanged."""
    managers_df = create_inline_table(
        orders_df.sparkSession, "region string, manager string", managers.items()
    )
    result = audited_lookup(orders_df, managers_df, "region")
    logger.info(
        "Manager lookup: %d rows before, %d after, %d without a manager",
        result.rows_before,
        result.rows_after,
        result.unmatched,
    )
    return result


def flag_high_value(
    orders_df: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Add a ``flag`` column: 'high_value' for amounts above ``threshold``, otherwise null."""
    return orders_df.withColumn(
        "flag", F.when(F.col("amount") > threshold, "high_value")
    )


def apply_region_uplift(
    orders_df: DataFrame, region: str, factor: float = 1.1
) -> DataFrame:
    """Add ``uplifted_amount`` for orders in ``region``, leaving ``amount`` unchanged."""
    uplifted_amount = F.when(F.col("region") == region, F.col("amount") * factor)
    return orders_df.withColumn("uplifted_amount", uplifted_amount)
