"""Parquet tables written one partition at a time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingInputError
from tallyhouse.sources import filesystem
from tallyhouse.sources.files import store


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned as ``path/COLUMN=VALUE``, for example by run or by batch.

    A partition is complete once it has a ``_SUCCESS`` marker. Rewriting a value overwrites only
    that partition, so retrying an interrupted run or batch is idempotent.
    """

    spark: SparkSession
    path: str
    column: str = "batch"

    def write(self, value: int | str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the partition for ``value`` and read it back."""
        return store(df, self.folder(value), overwrite=True)

    def mark_complete(self, value: int | str) -> None:
        """Add ``_SUCCESS`` to a partition populated with subdirectories, not by :meth:`write`."""
        filesystem.write_bytes(self.spark, f"{self.folder(value)}/_SUCCESS", b"")

    def has(self, value: int | str) -> bool:
        """Return whether the partition for ``value`` is complete."""
        return filesystem.exists(self.spark, f"{self.folder(value)}/_SUCCESS")

    def completed(self) -> list[str]:
        """List the values of all complete partitions."""
        markers = filesystem.glob_paths(self.spark, f"{self.folder('*')}/_SUCCESS")
        return [marker.split("/")[-2].partition("=")[2] for marker in markers]

    def completed_numbers(self) -> list[int]:
        """List the values of all complete partitions as integers, in ascending order."""
        return sorted(map(int, self.completed()))

    def read(self, values: Sequence[int | str]) -> DataFrame:
        """Read the partitions for ``values``, with the partition column last."""
        if not values:
            raise MissingInputError(f"Nothing has been stored in {self.path} yet")
        return self.spark.read.option("basePath", self.path).parquet(
            *map(self.folder, values)
        )

    def folder(self, value: int | str) -> str:
        """Return the path of the partition directory for ``value``."""
        return f"{self.path}/{self.column}={value}"
