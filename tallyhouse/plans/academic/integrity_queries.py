"""Queries that validate, load and modify the academic tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import constraints
from tallyhouse.plans.academic import loading, maintenance
from tallyhouse.plans.academic.schema import RULES, load_raw_tables
from tallyhouse.sources.catalog import scratch_namespace
from tallyhouse.sources.tables import load_tables
from tallyhouse.workspace import new_scratch_path


def academic_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate a not-null, length or range constraint."""
    return constraints.find_value_violations(load_raw_tables(spark, data_dir), RULES)


def academic_unique_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate key values that violate a unique constraint."""
    return constraints.find_unique_violations(load_raw_tables(spark, data_dir), RULES)


def academic_foreign_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows whose foreign key has no matching parent."""
    return constraints.find_foreign_key_violations(
        load_raw_tables(spark, data_dir), RULES
    )


def academic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five tables with constraints enforced, and count loaded and rejected rows."""
    with scratch_namespace(spark, "academic") as namespace:
        return loading.load_all(load_raw_tables(spark, data_dir), namespace)


def academic_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected during a load, with their reasons, for manual correction."""
    with scratch_namespace(spark, "academic") as namespace:
        loading.load_all(load_raw_tables(spark, data_dir), namespace)
        return namespace.table(loading.REJECTS_TABLE)


def academic_cascade_delete(
    spark: SparkSession, data_dir: str, *, grade: int = 4, course_code: str = "DB"
) -> DataFrame:
    """Cascade-delete one year of students and one course, and return the remaining enrollments."""
    conditions = {
        "students": F.col("grade") == grade,
        "courses": F.col("code") == course_code,
    }
    tables = load_raw_tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "academic")
    return maintenance.delete_records(tables, conditions, output_dir)["enrollments"]


def students_update_major(
    spark: SparkSession,
    data_dir: str,
    *,
    major_code: str = "HR",
    joined: tuple[date, date] = (date(2026, 3, 1), date(2026, 3, 31)),
) -> DataFrame:
    """Reassign a cohort to another major, and return every student's major after the update."""
    students, majors = load_tables(spark, data_dir, "students", "majors")
    output_path = new_scratch_path(spark, "students")
    updated_df = maintenance.reassign_cohort_major(
        students, majors, major_code, joined, output_path
    )
    return updated_df.select("student_id", "name", "major_id", "matched")
