"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``. Each
application creates its own subdirectory there, which is deleted when the application exits.
"""

import io
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import ConfigurationError
from tallyhouse.sources import files, filesystem

_application_dirs: dict[tuple[str, str], str] = {}
_shipped_app_ids: set[str] = set()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_application_dir(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, prevents nondeterministic results from being recomputed, and gives
    the optimizer accurate size statistics, so it broadcasts the table only if it really is small.
    Set ``by`` to a low-cardinality column to partition the table and enable partition pruning.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    return files.write_partitioned(rows, path, by) if by else files.store(rows, path)


class RollingScratchTable:
    """A scratch table that retains only its latest version, to bound storage use."""

    def __init__(self) -> None:
        self._latest: filesystem.TemporaryDirectory | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may depend on the previous version, then delete that version."""
        spark = rows.sparkSession
        temp_dir = filesystem.TemporaryDirectory(
            spark, _get_application_dir(spark), "step"
        )
        stored_df = files.store(rows, f"{temp_dir.path}/rows")
        if self._latest:
            self._latest.remove()
        self._latest = temp_dir
        return stored_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a deterministic DataFrame for reuse within the block, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so they need not install it. Call before any UDF."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    # A package imported from an archive was already distributed through --py-files.
    if package_dir.is_dir():
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        sc.addPyFile(filesystem.write_bytes(spark, zip_path, buffer.getvalue()))
    _shipped_app_ids.add(sc.applicationId)


def _get_application_dir(spark: SparkSession) -> str:
    root = _get_shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_dirs:
        _application_dirs[key] = filesystem.TemporaryDirectory(
            spark, root, "tallyhouse"
        ).path
    return _application_dirs[key]


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    local_temp_uri = Path(tempfile.gettempdir()).as_uri()
    sc.setCheckpointDir(
        filesystem.TemporaryDirectory(spark, local_temp_uri, "tallyhouse").path
    )
    return sc.getCheckpointDir()
