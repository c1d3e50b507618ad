"""Queries over the ``shop_events`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.events import analysis
from tallyhouse.sources.tables import load_table


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of positive amounts per event type, ranked by descending count."""
    return analysis.summarize(load_table(spark, data_dir, "shop_events"))


def event_summary_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-user discrepancies caused by duplicates, null timestamps or negative amounts."""
    return analysis.reconcile_with_ledger(load_table(spark, data_dir, "shop_events"))


def event_daily_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate positive amounts by date and event type, using Spark SQL on the event files."""
    return spark.sql(
        f"""
        SELECT date(ts) AS event_date, event_type,
               count(*) AS event_count, avg(amount) AS mean_amount
        FROM {{events}}
        WHERE {analysis.POSITIVE_AMOUNT}
        GROUP BY ALL
        """,
        events=load_table(spark, data_dir, "shop_events"),
    )
