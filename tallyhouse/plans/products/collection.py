"""Fetch one record per product id, retrying failures in subsequent runs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import check
from tallyhouse.operators.fetch import FetchPolicy, LookupFn, fetch_with_checkpoints
from tallyhouse.sources import filesystem
from tallyhouse.sources.files import store
from tallyhouse.sources.folders import PartitionedTable

logger = logging.getLogger(__name__)

KEY = "product_id"


@dataclass(frozen=True)
class Collection:
    """A resumable product fetch job that persists its state in ``folder``.

    Each run writes its results to ``outcomes/run=N``. Any failed ids are written with their failure
    reasons as JSON to ``dead_letter/run=N``, which is the input to the next run. Completed runs are
    immutable, so no record is fetched or stored twice. When called again, an interrupted run
    resumes after its last checkpointed bucket of ids.
    """

    spark: SparkSession
    folder: str
    lookup: LookupFn
    policy: FetchPolicy = FetchPolicy()

    def start(self, requests: DataFrame) -> DataFrame:
        """Run the initial fetch for ``requests`` (one row per id) and return its outcomes."""
        check(
            not self.runs(), f"The collection in {self.folder} has been started already"
        )
        return self._run(1, requests)

    def retry(self, requests: DataFrame | None = None) -> DataFrame:
        """Retry only the dead-lettered ids in a new run and return its outcomes.

        ``requests`` is required only if the lookup uses request columns other than the id.
        """
        pending = self.dead_letter().select(KEY, "attempts")
        return self._run(
            self.runs()[-1] + 1,
            pending if requests is None else requests.join(pending, KEY),
        )

    def runs(self) -> list[int]:
        """Return the completed run numbers."""
        return self._outcomes.completed_numbers()

    def state(self) -> DataFrame:
        """Return each id's ``collected_in`` run, ``attempts``, latest ``reason`` and ``body``."""
        runs = self.runs()
        latest_outcomes = self._outcomes.read(runs).where(
            F.col("ok") | (F.col("run") == runs[-1])
        )
        return latest_outcomes.selectExpr(
            KEY, "if(ok, int(run), NULL) AS collected_in", "attempts", "reason", "body"
        )

    def dead_letter(self) -> DataFrame:
        """Return the ids that are still failing after the latest run.

        Writes the dead-letter file if there are failures and it is missing. This also recovers a
        run that was interrupted between writing its outcomes and its dead-letter file.
        """
        latest_run = self.runs()[-1:]
        failed = (
            self._outcomes.read(latest_run)
            .where("NOT ok")
            .select(KEY, "attempts", "reason")
        )
        path = f"{self.folder}/dead_letter/run={latest_run[0]}"
        if filesystem.exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.json(path, failed.schema)
        return (
            failed if failed.isEmpty() else store(failed, path, "json", overwrite=True)
        )

    @property
    def _outcomes(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/outcomes", "run")

    def _run(self, run_number: int, requests: DataFrame) -> DataFrame:
        run_dir = self._outcomes.folder(run_number)
        outcomes = fetch_with_checkpoints(
            requests, KEY, self.lookup, run_dir, self.policy
        )
        self._outcomes.mark_complete(run_number)
        self.dead_letter()
        logger.info("Stored run %d of the collection in %s", run_number, self.folder)
        return outcomes
