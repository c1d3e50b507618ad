"""Streaming ingestion and validation of JSON feeds."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.feeds.definitions import Feed
from tallyhouse.plans.feeds.intake import (
    IngestionResult,
    validate_documents,
    filter_feed_documents,
    split_validation_results,
)
from tallyhouse.sources.folders import PartitionedTable
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import runner
from tallyhouse.workspace import cached


@dataclass(frozen=True)
class StreamingIngestion:
    """Appends a feed's records to the ``valid``, ``rejects`` and ``files`` tables exactly once.

    Each micro-batch has its own partition in every table, so a replay cannot create duplicates.
    ``files`` is written last and acts as the commit marker: readers see only the batches it
    contains, so the three tables are always consistent.
    """

    feed: Feed

    def start(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume streaming ``json_files``, writing the tables to ``output_dir``."""
        documents_df = filter_feed_documents(
            stream_table(spark, data_dir, "json_files"), self.feed
        )
        return runner.start(
            documents_df, partial(self.append, output_dir), output_dir, interval
        )

    def append(self, output_dir: str, documents_df: DataFrame, batch_id: int) -> None:
        """Validate and write a micro-batch of documents, unless it is already committed."""
        tables = _get_output_tables(documents_df.sparkSession, output_dir)
        if tables["files"].has(batch_id):
            return
        with cached(validate_documents(documents_df, self.feed)) as validated_df:
            result = split_validation_results(validated_df, self.feed)
            for name, table in tables.items():
                table.write(batch_id, getattr(result, name))

    def read(self, spark: SparkSession, output_dir: str) -> IngestionResult:
        """Read the three tables as of the last committed micro-batch."""
        tables = _get_output_tables(spark, output_dir)
        committed_ids = tables["files"].completed_numbers()
        dfs = {
            name: table.read(committed_ids).drop("batch")
            for name, table in tables.items()
        }
        return IngestionResult(**dfs)


def _get_output_tables(
    spark: SparkSession, output_dir: str
) -> dict[str, PartitionedTable]:
    names = ("valid", "rejects", "files")
    return {name: PartitionedTable(spark, f"{output_dir}/{name}") for name in names}
