"""Queries that join students, enrollments and courses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    cross_join_distinct_values,
    full_join,
    lookup,
    right_join_parents,
    anti_join,
)
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.ranges import nulls_last
from tallyhouse.plans.academic.owners import assign_owners
from tallyhouse.sources.catalog import scratch_namespace
from tallyhouse.sources.tables import load_tables
from tallyhouse.workspace import materialize


def student_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the course and grade of every enrollment that has a matching student."""
    students, enrollments = _load_join_inputs(spark, data_dir)
    matched = lookup(enrollments, students, "student_id", "inner")
    return matched.select("student_id", "name", "course_id", "grade")


def students_with_any_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every student's courses and grades, with one null-padded row per unenrolled student."""
    unenrolled_students = anti_join(*_load_join_inputs(spark, data_dir), "student_id")
    return student_courses(spark, data_dir).unionByName(
        unenrolled_students, allowMissingColumns=True
    )


def enrollments_with_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every enrollment to its student, retaining orphan enrollments."""
    return right_join_parents(
        *_load_join_inputs(spark, data_dir), "student_id", "enroll_student_id"
    )


def student_enrollment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of students and enrollments, ordered by student ID."""
    students, enrollments = _load_join_inputs(spark, data_dir)
    # A row's position in its file is stable across task retries. As the final sort key, it lets
    # the sort split a skewed ID across partitions, even if its rows are identical.
    with_position = enrollments.withColumn("position", F.monotonically_increasing_id())
    joined = full_join(students, with_position, "student_id", "enroll_student_id")
    id_order = F.coalesce("student_id", "enroll_student_id").asc_nulls_last()
    return joined.orderBy(id_order, "position").drop("position")


def academic_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each enrollment with its student, major, course, professor and score."""
    enrollments, students, courses, staff, majors = load_tables(
        spark, data_dir, "enrollments", "students", "courses", "staff", "majors"
    )
    professors = staff.selectExpr("emp_id AS professor_id", "name AS professor_name")
    # Materialize the join so its size is known and it can be broadcast however large staff is.
    staffed_courses = materialize(courses.join(professors, "professor_id"))
    major_names = majors.selectExpr("major_id", "name AS major_name")
    return lookup(
        _join_students_and_courses(enrollments, students, staffed_courses),
        major_names,
        "major_id",
    ).selectExpr(
        "student_id",
        "course_id",
        "student_no",
        "student_name",
        "coalesce(major_name, 'unassigned') AS major_name",
        "course_title",
        "professor_name",
        "coalesce(string(score), 'not entered') AS score_text",
    )


def academic_grade_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each enrollment's score to a letter grade, with student and course details."""
    band = """CASE WHEN score IS NULL THEN 'not entered'
                   WHEN score >= 90 THEN 'A' WHEN score >= 80 THEN 'B'
                   WHEN score >= 70 THEN 'C' WHEN score >= 60 THEN 'D' ELSE 'F' END AS band"""
    tables = load_tables(spark, data_dir, "enrollments", "students", "courses")
    return _join_students_and_courses(*tables).selectExpr(
        "student_id",
        "course_id",
        "student_no",
        "student_name",
        "course_title",
        "score",
        band,
    )


def course_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct known students per course, plus a row for unenrolled students."""
    students, enrollments = _load_join_inputs(spark, data_dir)
    distinct_enrollments = enrollments.select("student_id", "course_id").distinct()
    counts = (
        students.join(distinct_enrollments, "student_id", "left")
        .groupBy("course_id")
        .agg(F.expr("count(*) AS student_count"))
    )
    return counts.selectExpr(
        "coalesce(string(course_id), 'not enrolled') AS course_label", "*"
    )


def courses_by_credits(
    spark: SparkSession, data_dir: str, *, credits: tuple[int, int] = (3, 4)
) -> DataFrame:
    """List the courses within a credit range, ranked by code, with their enrollment counts."""
    courses, enrollments = load_tables(spark, data_dir, "courses", "enrollments")
    filtered_courses = courses.where(F.col("credits").between(*credits))
    return (
        with_row_number(filtered_courses, [nulls_last("code"), "course_id"], "place")
        .join(enrollments.groupBy("course_id").count(), "course_id", "left")
        .selectExpr(
            "course_id",
            "place",
            "code",
            "title",
            "credits",
            "coalesce(count, 0) AS enroll_count",
        )
    )


def course_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join students with all courses that have enrollments, as recommendation candidates."""
    students, enrollments = load_tables(spark, data_dir, "students", "enrollments")
    candidates = cross_join_distinct_values(
        students.select("student_id", "name"), enrollments, "course_id"
    )
    return candidates.select("student_id", "course_id", "name")


def course_owner_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign courses in use to ten managers, and report each course's manager and enrollments."""
    tables = load_tables(spark, data_dir, "enrollments", "courses", "staff")
    with scratch_namespace(spark, "owners") as namespace:
        return assign_owners(*tables, namespace)


def _load_join_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    students, enrollments = load_tables(spark, data_dir, "students", "enrollments")
    return students.select("student_id", "name"), enrollments.drop(
        "enrolled_at", "score"
    )


def _join_students_and_courses(
    enrollments: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Inner join enrollments to their students and courses."""
    student_details = students.selectExpr(
        "student_id", "student_no", "name AS student_name", "major_id"
    )
    course_details = courses.withColumnRenamed("title", "course_title")
    return lookup(
        lookup(enrollments, student_details, "student_id", "inner"),
        course_details,
        "course_id",
        "inner",
    )
