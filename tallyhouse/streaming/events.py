"""Deduplicate and summarize an event stream with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.events.analysis import POSITIVE_AMOUNT


def first_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate events with a positive amount, emitting each in the first batch that contains it.

    Streaming ``dropDuplicates`` would shuffle every duplicate of an event to one task, whereas an
    aggregation combines them map-side. Its state holds the timestamp of the event's first batch,
    which Spark checkpoints and reuses if the batch is replayed.
    """
    return (
        events.where(POSITIVE_AMOUNT)
        .withColumn("arrived", F.current_timestamp())
        .groupBy("event_id", "event_type", "amount")
        .agg(F.expr("min(arrived) = max(arrived) AS is_new"))
        .where("is_new")
    )


def add_to_summary(new_events: DataFrame, summary: DataFrame | None) -> DataFrame:
    """Merge new events into the running ``event_count`` and ``mean_amount`` per event type."""
    partials_df = new_events.selectExpr(
        "event_type", "1L AS event_count", "amount AS mean_amount"
    )
    if summary is not None:
        partials_df = partials_df.unionByName(summary)
    return partials_df.groupBy("event_type").agg(
        F.expr("sum(event_count) AS event_count"),
        F.expr("sum(event_count * mean_amount) / sum(event_count) AS mean_amount"),
    )
