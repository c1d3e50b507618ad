"""Queries that list students: rosters, cohorts and the directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.operators.joins import lookup, semi_join, anti_join
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.ranges import descending, nulls_last
from tallyhouse.sources.tables import load_tables

TERM_START = date(2026, 9, 1)


def students_in_major(
    spark: SparkSession, data_dir: str, *, major_code: str = "CS", from_grade: int = 2
) -> DataFrame:
    """Return a major's roster from year ``from_grade`` up, numbered by descending year."""
    students, majors = load_tables(spark, data_dir, "students", "majors")
    roster = filter_by_major(students, majors, major_code).where(
        F.col("grade") >= from_grade
    )
    sort_cols = [descending("grade"), nulls_last("name"), "student_id"]
    numbered_df = with_row_number(roster, sort_cols, "place")
    return numbered_df.select(
        "student_id", "place", "student_no", "name", "grade", "phone"
    )


def student_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's directory entry as of the start of term."""
    return build_directory(
        *load_tables(spark, data_dir, "students", "majors"), as_of=TERM_START
    )


def student_major_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each student's major code with a correlated scalar subquery.

    Unlike a join, this fails if a major ID matches more than one row.
    """
    students, majors = load_tables(spark, data_dir, "students", "majors")
    matching_major = majors.alias("m").where(
        F.col("m.major_id") == F.col("s.major_id").outer()
    )
    major_code = matching_major.select("code").scalar().alias("major_code")
    return students.alias("s").select("student_id", "name", major_code)


def students_enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students who have at least one enrollment."""
    students, enrollments = load_tables(spark, data_dir, "students", "enrollments")
    return semi_join(students, enrollments, "student_id").select("student_id", "name")


def students_never_enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students who have no enrollments."""
    students, enrollments = load_tables(spark, data_dir, "students", "enrollments")
    return anti_join(students, enrollments, "student_id").select("student_id", "name")


def students_without_course(
    spark: SparkSession, data_dir: str, *, course_code: str = "DB"
) -> DataFrame:
    """List the students who have not taken a course with the given code."""
    students, *course_tables = load_tables(
        spark, data_dir, "students", "enrollments", "courses"
    )
    course_enrollments = filter_by_course(*course_tables, course_code)
    return anti_join(students, course_enrollments, "student_id").select(
        "student_id", "name"
    )


def cohort_union(
    spark: SparkSession,
    data_dir: str,
    *,
    major_code: str = "CS",
    course_code: str = "DB"
) -> DataFrame:
    """List the distinct students who are in the given major or took the given course.

    Filtering on both conditions computes the union in a single pass over the students,
    with no need to deduplicate afterwards.
    """
    students, majors, enrollments, courses = load_tables(
        spark, data_dir, "students", "majors", "enrollments", "courses"
    )
    course_students = filter_by_course(enrollments, courses, course_code).selectExpr(
        "student_id", "true AS took"
    )
    return (
        with_major_code(students, majors)
        .join(course_students.distinct(), "student_id", "left")
        .where((F.col("major_code") == major_code) | F.col("took"))
        .select("student_id", "name", "major_code")
    )


def build_directory(
    students: DataFrame, majors: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each student's major, phone, year label and days since joining.

    Days are counted up to ``as_of``, which defaults to the current UTC date.
    """
    as_of_date = F.lit(as_of) if as_of else utc_date(F.current_timestamp())
    return (
        lookup(
            students, majors.selectExpr("major_id", "name AS major_name"), "major_id"
        )
        .withColumns({"joined": utc_date(F.col("created_at")), "today": as_of_date})
        .selectExpr(
            "student_id",
            "student_no",
            "name",
            "major_name",
            "coalesce(phone, 'not registered') AS phone_display",
            """CASE grade WHEN 1 THEN 'freshman' WHEN 4 THEN 'final year'
                          ELSE 'year ' || grade END AS grade_label""",
            "year(joined) AS joined_year",
            "string(joined) AS joined_date",
            "datediff(today, joined) AS days_since_joined",
        )
    )


def filter_by_major(students: DataFrame, majors: DataFrame, code: str) -> DataFrame:
    """Return the students in any major with the given code."""
    return lookup(
        students, majors.where(F.col("code") == code), "major_id", "left_semi"
    )


def filter_by_course(
    enrollments: DataFrame, courses: DataFrame, code: str
) -> DataFrame:
    """Return the enrollments in any course with the given code."""
    return lookup(
        enrollments, courses.where(F.col("code") == code), "course_id", "left_semi"
    )


def with_major_code(students: DataFrame, majors: DataFrame) -> DataFrame:
    """Add ``major_code``, which is null if the student's major is null or unknown."""
    return lookup(
        students, majors.selectExpr("major_id", "code AS major_code"), "major_id"
    )
