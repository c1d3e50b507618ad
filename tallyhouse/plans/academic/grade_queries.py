"""Queries that compare students by their grades.

GPAs are compared with their means as integer hundredths to avoid rounding errors.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import round_ratio
from tallyhouse.operators.joins import (
    join_group_aggregates,
    null_safe_join,
    lookup,
    split_hot_keys,
    with_global_aggregates,
)
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.rows import replicate_rows
from tallyhouse.plans.academic.student_queries import filter_by_major, with_major_code
from tallyhouse.sources.tables import load_table, load_tables

# Points per letter grade. Any other letter maps to null.
GRADE_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1}

_STUDENT_COLUMNS = ("student_id", "name", "major_id", "gpa")


def students_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students whose GPA is above the overall mean."""
    return _filter_above_mean(load_table(spark, data_dir, "students"), by=[])


def students_above_major_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students whose GPA is above the mean for their major."""
    students = load_table(spark, data_dir, "students").where("major_id IS NOT NULL")
    return _filter_above_mean(students, by=["major_id"])


def major_gap_to_average(
    spark: SparkSession, data_dir: str, *, major_code: str = "HR"
) -> DataFrame:
    """Compare the GPA of each student in a major with the overall mean."""
    students, majors = load_tables(spark, data_dir, "students", "majors")
    rounded_cols = {
        name: (round_ratio(F.col(numerator), F.col("graded")) / 100).cast(
            "decimal(4,2)"
        )
        for name, numerator in {
            "overall_avg_gpa": "total",
            "diff_from_avg": "excess",
        }.items()
    }
    comparison_df = filter_by_major(
        _with_mean_deviation(students, by=[]), majors, major_code
    ).withColumns(rounded_cols)
    return comparison_df.select("student_id", "name", "gpa", *rounded_cols)


def gpa_tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students by major and GPA tier, with a subtotal per major and a grand total.

    The tier is 'low' below 3.0, 'middle' up to 3.5, and 'high' otherwise, including null GPAs.
    """
    students, majors = load_tables(spark, data_dir, "students", "majors")
    tier_expr = (
        "CASE WHEN gpa < 3.0 THEN 'low' WHEN gpa <= 3.5 THEN 'middle' ELSE 'high' END"
    )
    counts = students.groupBy("major_id", F.expr(tier_expr).alias("gpa_tier")).count()
    # A rollup of empty input has no grand total, so add a zero-count row and drop its subtotals.
    padded_counts = counts.union(spark.sql("VALUES (NULL, 'high', 0L)"))
    return (
        with_major_code(padded_counts, majors)
        .rollup("major_code", "gpa_tier")
        .agg(F.expr("grouping_id() AS level"), F.expr("sum(count) AS student_count"))
        .where("student_count > 0 OR level = 3")
        .selectExpr(
            "CASE level WHEN 0 THEN 'detail' WHEN 1 THEN 'subtotal' ELSE 'total' END AS row_kind",
            "if(level = 3, 'ALL', major_code) AS major_code",
            "gpa_tier",
            "student_count",
        )
    )


def top_students_per_major(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return each major's top ``k`` students with row number, rank, dense rank and major size.

    Anyone who outranks a top-k student is also in the top k, so ranking only those rows is enough.
    """
    students = load_table(spark, data_dir, "students").select(*_STUDENT_COLUMNS)
    gpa_window = Window.partitionBy("major_id").orderBy(F.desc_nulls_last("gpa"))
    top_students = top_per_group(
        students, ["major_id"], [F.desc_nulls_last("gpa"), "student_id"], k
    )
    ranked_df = top_students.withColumns(
        {
            "gpa_rank": F.rank().over(gpa_window),
            "gpa_dense_rank": F.dense_rank().over(gpa_window),
        }
    )
    major_sizes = students.groupBy("major_id").agg(F.expr("count(*) AS total_in_major"))
    return null_safe_join(ranked_df, major_sizes, ["major_id"])


def grade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's course-to-course grade change, trend and grade point range.

    To limit skew, duplicate rows for hot student keys are aggregated before the window and expanded
    after it. For those students, the window sees at most one row per course code and letter grade.
    """
    enrollments, courses = load_tables(spark, data_dir, "enrollments", "courses")
    grades = lookup(
        enrollments, courses.select("course_id", "code"), "course_id"
    ).selectExpr("student_id", "code AS course_code", "grade")
    hot_df, cold_df = split_hot_keys(grades, ["student_id"])
    deduped_df = _with_grade_history(
        hot_df.groupBy(*hot_df.columns).agg(F.expr("count(*) - 1 AS repeats"))
    )
    duplicates_df = replicate_rows(
        deduped_df.withColumn("prev_points", F.col("points")), "repeats"
    )
    history_df = (
        _with_grade_history(cold_df)
        .union(deduped_df.drop("repeats"))
        .union(duplicates_df)
    )
    return history_df.selectExpr(
        "* EXCEPT (points_range)",
        "points - prev_points AS diff",
        """CASE WHEN prev_points IS NULL THEN 'first' WHEN points > prev_points THEN 'up'
                WHEN points = prev_points THEN 'same' ELSE 'down' END AS trend""",
        "points_range",
    )


def _with_grade_history(grades: DataFrame) -> DataFrame:
    """Add ``points``, the previous course's ``prev_points`` and the student's ``points_range``."""
    points_map = F.map_from_arrays(
        F.lit(list(GRADE_POINTS)), F.lit(list(GRADE_POINTS.values()))
    )
    sort_cols = F.asc_nulls_last("course_code"), F.asc_nulls_last("grade")
    student_window = Window.partitionBy("student_id").orderBy(*sort_cols)
    unbounded_window = student_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return grades.withColumn(
        "points", F.try_element_at(points_map, "grade")
    ).withColumns(
        {
            "prev_points": F.lag("points").over(student_window),
            "points_range": F.max("points").over(unbounded_window)
            - F.min("points").over(unbounded_window),
        }
    )


def _with_mean_deviation(students: DataFrame, by: list[str]) -> DataFrame:
    """Add the group's GPA sum (``total``), non-null count (``graded``) and each row's ``excess``.

    ``excess / graded`` is the deviation from the group mean, in hundredths.
    """
    scaled_df = students.selectExpr(
        *_STUDENT_COLUMNS, "bigint(gpa * 100) AS hundredths"
    )
    totals_df = scaled_df.groupBy(*by).agg(
        F.expr("sum(hundredths) AS total"), F.expr("count(hundredths) AS graded")
    )
    joined_df = (
        join_group_aggregates(scaled_df, totals_df, by)
        if by
        else with_global_aggregates(scaled_df, totals_df)
    )
    return joined_df.withColumn("excess", F.expr("hundredths * graded - total"))


def _filter_above_mean(students: DataFrame, by: list[str]) -> DataFrame:
    return (
        _with_mean_deviation(students, by).where("excess > 0").select(*_STUDENT_COLUMNS)
    )
