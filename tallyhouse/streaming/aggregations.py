"""Streaming aggregations that update incrementally as input files arrive."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.viewing.analysis import binges
from tallyhouse.plans.viewing.parsing import with_dates, with_shows
from tallyhouse.plans.weblogs.analysis import hourly_error_rate, request_counts
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import runner
from tallyhouse.streaming.current_table import UpsertTable
from tallyhouse.streaming.events import add_to_summary, first_deliveries


@dataclass(frozen=True)
class StreamingAggregation:
    """A streaming aggregation over an input table, with results upserted into an output table.

    Attributes:
        table: Name of the input table.
        aggregate: Transforms the input stream into the updated rows of each micro-batch.
        keys: Columns that uniquely identify a result row.
        fold: Optional function that merges a micro-batch with the stored result (None for the
            first batch) and returns the rows to upsert.
    """

    table: str
    aggregate: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    fold: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None

    def start(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query, writing the result to ``output_dir``."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            target = UpsertTable(batch_df.sparkSession, output_dir, self.keys)
            if self.fold:
                batch_df = self.fold(
                    batch_df, target.read() if target.exists() else None
                )
            target.apply(batch_df, batch_id)

        updates_df = self.aggregate(stream_table(spark, data_dir, self.table))
        return runner.start(updates_df, upsert_batch, output_dir, interval)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the result as of the last completed micro-batch."""
        return UpsertTable(spark, output_dir, self.keys).read()


def _aggregate_binges(history: DataFrame) -> DataFrame:
    return binges(with_dates(with_shows(history)))


LOG_COUNTS = StreamingAggregation("web_logs", request_counts, ("dimension", "label"))
LOG_ERROR_RATE = StreamingAggregation("web_logs", hourly_error_rate, ("hour_start",))
EVENT_SUMMARY = StreamingAggregation(
    "shop_events", first_deliveries, ("event_type",), add_to_summary
)
VIEWING_BINGE = StreamingAggregation(
    "viewing_history", _aggregate_binges, ("viewer_id", "show_key", "watched_on")
)
