"""Copy-on-write changes to stored academic tables. Inputs are never modified in place."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import check
from tallyhouse.functions.dates import utc_date
from tallyhouse.operators.changes import (
    first_per_key,
    update_where,
    upsert,
    with_defaults,
    with_identity,
)
from tallyhouse.operators.constraints import Tables, delete_cascading
from tallyhouse.operators.ranges import nulls_last
from tallyhouse.operators.rows import compact_partitions
from tallyhouse.plans.academic.schema import RULES
from tallyhouse.session import run_concurrently
from tallyhouse.sources import filesystem
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.files import store, write_partitioned
from tallyhouse.sources.folders import PartitionedTable
from tallyhouse.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

REGISTER_TABLE = "student_register"
_REGISTER_COLUMNS = (
    "id bigint, source_id bigint, student_no string, name string, email string, major_id bigint,"
    " grade smallint, phone string, gpa decimal(3,2), created_at timestamp,"
    " appended boolean DEFAULT false"
)

_ENROLLMENT_KEY = ["student_id", "course_id"]


def delete_records(
    tables: Tables, conditions: Mapping[str, Column], output_dir: str
) -> dict[str, DataFrame]:
    """Delete the students or courses that match a condition, cascading to their enrollments.

    The remaining rows of each affected table are written to ``output_dir`` as ``NAME.parquet``.
    """
    remaining_tables = delete_cascading(tables, RULES, conditions)
    write_tasks = [
        partial(store, df, f"{output_dir}/{name}.parquet")
        for name, df in remaining_tables.items()
    ]
    return dict(
        zip(
            remaining_tables,
            run_concurrently(tables["enrollments"].sparkSession, write_tasks),
        )
    )


def reassign_cohort_major(
    students: DataFrame,
    majors: DataFrame,
    major_code: str,
    joined_range: tuple[date, date],
    output_path: str,
) -> DataFrame:
    """Reassign the students who joined within an inclusive UTC date range to another major.

    The target is the lowest major ID with that code; if there is none, no rows are updated. The
    table is written with its original columns and returned with an extra ``matched`` column.
    """
    target_major_id = (
        majors.where(F.col("code") == major_code).agg(F.min("major_id")).first()[0]
    )
    in_cohort = utc_date(F.col("created_at")).between(*joined_range)
    is_matched = (in_cohort & F.lit(target_major_id is not None)).eqNullSafe(True)
    updated_df = update_where(
        students, is_matched, {"major_id": F.lit(target_major_id)}
    )
    return store(updated_df, output_path).withColumn("matched", is_matched)


def create_register(namespace: Namespace, students: DataFrame) -> DataFrame:
    """Create the student register, preserving the students' IDs and creation times."""
    register_df = students.withColumnRenamed("student_id", "id").withColumn(
        "source_id", F.col("id")
    )
    return namespace.replace_table(REGISTER_TABLE, _REGISTER_COLUMNS, register_df)


def register_students(
    namespace: Namespace, applicants: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Append applicants to the register with new sequential IDs, and return the full register.

    Applicants must have a unique ``source_id``. IDs are assigned in ``student_no`` order, and
    ``created_at`` defaults to the run time if the column is missing.
    """
    sort_cols = [nulls_last("student_no"), "source_id"]
    new_students = with_identity(
        applicants, namespace.table(REGISTER_TABLE), "id", sort_cols
    )
    now = run_time or datetime.now(timezone.utc)
    defaults = {"created_at": F.lit(now), "appended": F.lit(True)}
    namespace.insert(REGISTER_TABLE, with_defaults(new_students, defaults))
    return namespace.table(REGISTER_TABLE)


@dataclass(frozen=True)
class EnrollmentTable:
    """A table in ``folder`` with one row per student and course, upserted from numbered batches.

    Keys are hash-partitioned into ``buckets`` buckets, a count fixed by the first batch. Each batch
    rewrites only the affected buckets, as ``table/batch=N/bucket=K``, and each bucket is read from
    its latest batch. An interrupted merge leaves the previous state intact, so any batch can
    safely be retried.
    """

    spark: SparkSession
    folder: str
    buckets: int = 16

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        """Upsert a batch, inserting new keys and replacing the rows of existing ones.

        The batch is deduplicated by latest date, then highest score, then grade in ascending order.
        Rows with a null key column are quarantined in ``set_aside/batch=N``.
        """
        merged_ids = self._versions.completed_numbers()
        if batch_id in merged_ids:
            logger.info("Batch %d has been merged already", batch_id)
            return
        check(
            all(batch_id > merged_id for merged_id in merged_ids),
            f"Batch {batch_id} comes after a later one",
        )

        has_key = F.expr("student_id IS NOT NULL AND course_id IS NOT NULL")
        self._keyless.write(batch_id, compact_partitions(batch_df.where(~has_key)))
        dedup_order = [
            F.desc("enrolled_at"),
            F.desc("score"),
            F.asc_nulls_last("grade"),
        ]
        valid_df = batch_df.where(has_key).to(
            StructType.fromDDL(SCHEMAS["enrollments"])
        )
        output_df = first_per_key(valid_df, _ENROLLMENT_KEY, dedup_order).selectExpr(
            "*", f"{batch_id:d} AS first_batch", f"{batch_id:d} AS last_batch"
        )
        bucket_col = F.pmod(F.xxhash64(*_ENROLLMENT_KEY), F.lit(self._bucket_count()))
        if current_dirs := self._current_folders():
            affected_buckets = {
                bucket for (bucket,) in valid_df.select(bucket_col).distinct().collect()
            }
            existing_df = self._read(
                current_dirs[bucket]
                for bucket in affected_buckets & current_dirs.keys()
            )
            output_df = upsert(
                existing_df, output_df, _ENROLLMENT_KEY, keep=["first_batch"]
            )
        bucketed_df = output_df.withColumn("bucket", bucket_col).hint(
            "rebalance", "bucket"
        )
        write_partitioned(
            bucketed_df, self._versions.folder(batch_id), "bucket", overwrite=True
        )

    def read(self) -> DataFrame:
        """Read the table, with the ``first_batch`` and ``last_batch`` that contained each key."""
        return self._read(self._current_folders().values())

    def superseded(self) -> list[str]:
        """List the bucket directories that are no longer read. The caller may delete them."""
        return sorted(
            {path for _, path in self._folders()} - {*self._current_folders().values()}
        )

    def set_aside(self) -> DataFrame:
        """Read the rows quarantined for a null student or course ID, with their ``batch``."""
        return self._keyless.read(self._versions.completed_numbers())

    def _bucket_count(self) -> int:
        prefix = f"{self.folder}/buckets="
        marker_paths = filesystem.glob_paths(self.spark, f"{prefix}*")
        marker_paths = marker_paths or [
            filesystem.write_bytes(self.spark, f"{prefix}{self.buckets}", b"")
        ]
        return int(marker_paths[0].rpartition("=")[2])

    def _folders(self) -> Iterator[tuple[int, str]]:
        """Yield (bucket, path) for each bucket directory of the completed batches, oldest first."""
        for batch_id in self._versions.completed_numbers():
            pattern = f"{self._versions.folder(batch_id)}/bucket=*"
            for path in filesystem.glob_paths(self.spark, pattern):
                yield int(path.rpartition("=")[2]), path

    def _current_folders(self) -> dict[int, str]:
        return dict(self._folders())

    def _read(self, paths: Iterable[str]) -> DataFrame:
        schema = f"{SCHEMAS['enrollments']}, first_batch int, last_batch int"
        return self.spark.read.schema(schema).parquet(*paths)

    @property
    def _versions(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/table")

    @property
    def _keyless(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/set_aside")
