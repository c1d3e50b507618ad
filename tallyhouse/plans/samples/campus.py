"""Formula-based campus dataset whose expected query results can be calculated by hand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import update_where
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.samples import series
from tallyhouse.sources.inline import create_inline_table, create_range_df
from tallyhouse.sources.tables import save_table

# Majors are assigned round-robin, except the last, which goes to the final 2% of students.
MAJOR_CODES = ("CS", "GEO", "LNG", "OPT", "URB", "HR")

# The last two courses only have orphan enrollments, which reference nonexistent students.
COURSE_CODES = (
    *(f"Course_{number}" for number in range(1, 21)),
    "DB",
    "Lost_1",
    "Lost_2",
)

_NUM_MANAGERS = 10


def write_campus(spark: SparkSession, data_dir: str, num_students: int) -> None:
    """Write academic, customer and order tables scaled to ``num_students`` to ``data_dir``."""
    students_df = _generate_students(spark, num_students)
    courses_df = _generate_courses(spark)
    tables = {
        "majors": _build_code_table(spark, "major_id", MAJOR_CODES).selectExpr(
            "*", "code AS name"
        ),
        "students": students_df,
        "courses": courses_df,
        "enrollments": _generate_enrollments(students_df, courses_df, num_students),
        "staff": _generate_staff(spark, 1 + _NUM_MANAGERS + 3 * num_students // 10),
        "customer": create_range_df(
            spark, "c_custkey", series.NUM_CUSTOMERS, first=1
        ).selectExpr("*", "'Customer ' || c_custkey AS c_name"),
        "orders": series.orders(spark, 3 * num_students).toDF(
            "o_orderkey", "o_custkey", "o_totalprice"
        ),
    }
    for table_name, df in tables.items():
        save_table(df, data_dir, table_name)


def _generate_students(spark: SparkSession, num_students: int) -> DataFrame:
    students_df = create_range_df(
        spark, "student_id", num_students, first=1
    ).selectExpr(
        "student_id",
        "format_string('S%09d', student_id) AS student_no",
        "'Student ' || student_id AS name",
        "student_id || '@college.example' AS email",
        f"student_id % {len(MAJOR_CODES) - 1} + 1 AS major_id",
        "student_id % 4 + 1 AS grade",
        "(20 + student_id % 30) * 0.1 AS gpa",
    )
    is_last_cohort = F.col("student_id") > num_students - num_students // 50
    return update_where(
        students_df, is_last_cohort, {"major_id": F.lit(len(MAJOR_CODES))}
    )


def _generate_courses(spark: SparkSession) -> DataFrame:
    return _build_code_table(spark, "course_id", COURSE_CODES).selectExpr(
        "*",
        "'Introduction to ' || code AS title",
        "course_id % 4 + 1 AS credits",
        f"course_id % {_NUM_MANAGERS} + 2 AS professor_id",
    )


def _generate_enrollments(
    students_df: DataFrame, courses_df: DataFrame, num_students: int
) -> DataFrame:
    orphans_df = create_inline_table(
        students_df.sparkSession,
        series.ENROLLMENT_COLUMNS,
        [
            (num_students + offset, 1, code, "A")
            for offset, code in enumerate(COURSE_CODES[-2:], start=1)
        ],
    )
    course_ids_df = courses_df.selectExpr("code AS course", "course_id")
    return lookup(
        series.enrollments(students_df).union(orphans_df), course_ids_df, "course"
    )


def _generate_staff(spark: SparkSession, num_employees: int) -> DataFrame:
    """Generate a root employee, their managers, and staff assigned round-robin to IDs 1 to 10."""
    return create_range_df(spark, "emp_id", num_employees, first=1).selectExpr(
        "emp_id",
        "format_string('E%08d', emp_id) AS staff_no",
        "'Employee ' || emp_id AS name",
        f"""CASE WHEN emp_id > {_NUM_MANAGERS + 1} THEN (emp_id - 2) % {_NUM_MANAGERS} + 1
                 WHEN emp_id > 1 THEN 1 END AS manager_id""",
    )


def _build_code_table(
    spark: SparkSession, key_column: str, codes: tuple[str, ...]
) -> DataFrame:
    return create_inline_table(
        spark, f"{key_column} bigint, code string", enumerate(codes, start=1)
    )
