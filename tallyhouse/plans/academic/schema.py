"""Columns and constraints of the five academic tables, with parent tables listed first."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.constraints import ForeignKey, TableConstraints
from tallyhouse.sources.tables import load_table

_MAJOR_FOREIGN_KEY = ForeignKey("major_id", "majors", "major_id")

RULES = (
    TableConstraints(
        "majors",
        row_id="major_id",
        required=("code", "name"),
        max_lengths={"code": 20, "name": 100},
        unique=[("code",)],
    ),
    TableConstraints(
        "staff",
        row_id="emp_id",
        required=("staff_no", "name"),
        max_lengths={"staff_no": 20, "name": 100},
        unique=[("staff_no",)],
        # manager_id is not enforced: one invalid manager row could get a whole department rejected.
        foreign_keys=[
            _MAJOR_FOREIGN_KEY,
            ForeignKey("manager_id", "staff", "emp_id", enforced=False),
        ],
    ),
    TableConstraints(
        "students",
        row_id="student_id",
        required=("student_no", "name", "email", "grade"),
        max_lengths={"student_no": 20, "name": 100, "email": 200, "phone": 20},
        checks={"grade": "grade BETWEEN 1 AND 4"},
        unique=[("student_no",), ("email",)],
        foreign_keys=[_MAJOR_FOREIGN_KEY],
    ),
    TableConstraints(
        "courses",
        row_id="course_id",
        required=("code", "title", "credits"),
        max_lengths={"code": 20, "title": 200},
        checks={"credits": "credits > 0"},
        unique=[("code",)],
        foreign_keys=[ForeignKey("professor_id", "staff", "emp_id")],
    ),
    TableConstraints(
        "enrollments",
        row_id="student_id",
        required=("student_id", "course_id"),
        unique=[("student_id", "course_id")],
        foreign_keys=[
            ForeignKey("student_id", "students", "student_id", cascade=True),
            ForeignKey("course_id", "courses", "course_id", cascade=True),
        ],
        keep_lowest="enrolled_at",
    ),
)


def load_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five source tables without enforcing constraints."""
    return {rules.name: load_table(spark, data_dir, rules.name) for rules in RULES}
