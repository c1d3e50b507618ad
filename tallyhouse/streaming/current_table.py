"""Upsert sink for streaming aggregations."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.folders import PartitionedTable


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in ``folder`` with one row per key, readable while the stream runs.

    Each micro-batch writes only its changed rows, so its cost is independent of the table size.
    After ``changes_per_snapshot`` such batches, the next one compacts the table into a full
    snapshot, which bounds the read cost. Readers ignore anything older than the latest snapshot.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    changes_per_snapshot: int = 50

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return bool(self._snapshots.completed())

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the next batch's changed rows. A batch that was already written is not rewritten."""
        snapshot_ids, change_ids = self._live_batches()
        if batch_id in snapshot_ids + change_ids:
            # Force evaluation, because Spark commits the stream's state only for computed batches.
            updates_df.write.format("noop").mode("append").save()
        elif not snapshot_ids:
            self._snapshots.write(batch_id, updates_df)
        elif len(change_ids) < self.changes_per_snapshot:
            self._changes.write(batch_id, updates_df)
        else:
            versions_df = self._versions(snapshot_ids, change_ids).unionByName(
                updates_df.withColumn("batch", F.lit(batch_id))
            )
            self._snapshots.write(batch_id, self._latest(versions_df))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_ids, change_ids = self._live_batches()
        versions_df = self._versions(snapshot_ids, change_ids)
        return self._latest(versions_df) if change_ids else versions_df.drop("batch")

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._snapshots.completed_numbers()[-1:]
        next_ids = count(max(snapshot_ids, default=-1) + 1)
        return snapshot_ids, list(takewhile(self._changes.has, next_ids))

    def _versions(self, snapshot_ids: list[int], change_ids: list[int]) -> DataFrame:
        df = self._snapshots.read(snapshot_ids)
        return df.unionByName(self._changes.read(change_ids)) if change_ids else df

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = df.drop("batch", *self.keys).columns
        return df.groupBy(*self.keys).agg(
            *(F.max_by(c, "batch").alias(c) for c in value_columns)
        )

    @property
    def _snapshots(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/snapshots")

    @property
    def _changes(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/changes")
