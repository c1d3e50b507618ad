"""Assign a manager as the owner of every course that has enrollments."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.catalog import Namespace
from tallyhouse.workspace import materialize

logger = logging.getLogger(__name__)

OWNERS_TABLE = "course_owners"
MANAGER_IDS = range(2, 12)


def assign_owners(
    enrollments: DataFrame,
    courses: DataFrame,
    staff: DataFrame,
    namespace: Namespace,
    manager_ids: Sequence[int] = MANAGER_IDS,
) -> DataFrame:
    """Assign sorted course codes to managers round-robin, save the result, and return a report.

    The report lists each code's manager and its count of enrollments with a non-null student ID.
    Owners missing from ``staff`` are logged, and their courses are reported with a null name.
    """
    enrollment_counts = materialize(
        enrollments.groupBy("course_id")
        .agg(F.expr("count(student_id) AS enrolled"))
        .join(courses.where("code IS NOT NULL"), "course_id")
        .groupBy(F.expr("code AS course_code"))
        .agg(F.expr("sum(enrolled) AS enroll_count"))
    )
    owner_id = F.get(
        F.lit(list(manager_ids)), F.expr(f"int((turn - 1) % {len(manager_ids)})")
    )
    assignments = with_row_number(enrollment_counts, ["course_code"], "turn").select(
        "course_code", owner_id.alias("manager_id")
    )
    owners = namespace.replace_table(
        OWNERS_TABLE, "course_code string, manager_id bigint", assignments
    )

    managers = staff.where(F.col("emp_id").isin(*manager_ids)).selectExpr(
        "emp_id AS manager_id", "name AS manager_name"
    )
    unmatched_owners = owners.join(managers, "manager_id", "left_anti")
    if unknown_ids := unmatched_owners.selectExpr(
        "sort_array(collect_set(manager_id))"
    ).first()[0]:
        logger.warning("Course owners who are not on the staff: %s", unknown_ids)
    report = owners.join(enrollment_counts, "course_code").join(
        managers, "manager_id", "left"
    )
    return report.select("course_code", "manager_id", "manager_name", "enroll_count")
