"""Storage for report tables, versioned by run."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import ConfigurationError
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import PartitionedTable

RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"


def current_run_stamp() -> str:
    """Give the present UTC time as a run stamp, such as ``20260301_090000``."""
    return datetime.now(timezone.utc).strftime(RUN_STAMP_FORMAT)


@dataclass(frozen=True)
class ReportStore:
    """Report tables stored as ``folder/TABLE/run_stamp=STAMP``.

    Each run writes only to its own partition, so it cannot corrupt another run's report.
    Partially written partitions are not visible to readers.
    """

    spark: SparkSession
    folder: str

    def save(self, table: str, stamp: str, rows: DataFrame) -> DataFrame:
        """Write a run's table and read it back. Reusing a stamp overwrites that partition."""
        return self._series(table).write(_validate_run_stamp(stamp), rows)

    def save_all(
        self, stamp: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write several tables for one run concurrently, and read them back."""
        tasks = [partial(self.save, name, stamp, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, tasks)))

    def path(self, name: str, stamp: str) -> str:
        """Return the directory for a run's non-tabular artifact, such as a model."""
        return self._series(name).folder(_validate_run_stamp(stamp))

    def stamps(self, table: str) -> list[str]:
        """List the stamps of the runs that wrote this table, oldest first."""
        return sorted(self._series(table).completed())

    def history(self, table: str) -> DataFrame:
        """Read the table across all runs, with ``run_stamp`` as the first column."""
        df = self._series(table).read(self.stamps(table))
        return df.select("run_stamp", *df.drop("run_stamp").columns)

    def _series(self, table: str) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/{table}", "run_stamp")


def _validate_run_stamp(stamp: str) -> str:
    if not re.fullmatch(r"[0-9]{8}_[0-9]{6}", stamp):
        raise ConfigurationError(
            f"A run stamp looks like 20260301_090000, not {stamp!r}"
        )
    return stamp
