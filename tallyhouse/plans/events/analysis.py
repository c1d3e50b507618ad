"""Aggregation and reconciliation of shop event amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import rank_summary
from tallyhouse.operators.reconcile import diff_tables
from tallyhouse.sources.files import CsvLayout, read_csv
from tallyhouse.sources.tables import SCHEMAS

# Spark sorts NaN above infinity, so a plain upper bound excludes both and can be pushed down.
POSITIVE_AMOUNT = "amount > 0 AND amount < double('inf')"
_NONZERO_AMOUNT = "amount != 0 AND amount > double('-inf') AND amount < double('inf')"


def read_events(
    spark: SparkSession, path: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read event CSV files directly, without loading them into a table first."""
    return read_csv(spark, path, SCHEMAS["shop_events"], layout)


def summarize(events: DataFrame) -> DataFrame:
    """Return the count and mean of positive amounts per event type, ranked by descending count."""
    amount_stats = _aggregate_amounts(events.where(POSITIVE_AMOUNT), "event_type")
    ranked = rank_summary(
        amount_stats, [F.desc("event_count"), F.asc_nulls_last("event_type")]
    )
    return ranked.selectExpr("place", "* EXCEPT (place)")


def reconcile_with_ledger(events: DataFrame) -> DataFrame:
    """Return the user and event type pairs whose summary and ledger aggregates differ.

    The summary counts every row with a positive amount, including duplicates. The ledger
    deduplicates events, requires a timestamp, and includes negative amounts.
    """
    keys = ["user_id", "event_type"]
    ledger_events = (
        events.where(f"ts IS NOT NULL AND {_NONZERO_AMOUNT}").drop("ts").distinct()
    )
    summary, ledger = (
        _aggregate_amounts(df, *keys).toDF(*keys, "count", "mean")
        for df in (events.where(POSITIVE_AMOUNT), ledger_events)
    )
    return diff_tables(summary, ledger, keys)


def _aggregate_amounts(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(
        F.expr("count(*) AS event_count"), F.expr("avg(amount) AS mean_amount")
    )
