"""Tests for the tables written by the academic jobs."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.errors import CheckFailedError
from tallyhouse.operators import constraints
from tallyhouse.plans.academic import loading, maintenance
from tallyhouse.plans.academic.enrollment_queries import (
    course_owner_report,
    student_enrollment_overview,
)
from tallyhouse.plans.academic.integrity_queries import academic_load_rejects
from tallyhouse.plans.academic.schema import RULES, load_raw_tables
from tallyhouse.plans.academic.student_queries import (
    build_directory,
    student_major_codes,
)
from tallyhouse.sources.catalog import scratch_namespace
from tallyhouse.sources.tables import SCHEMAS
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.folders import write_tables

RUN_TIME = datetime(2026, 9, 1, tzinfo=timezone.utc)


@pytest.fixture
def raw(spark, odd_dir):
    return load_raw_tables(spark, odd_dir)


def test_load_is_idempotent_and_satisfies_constraints(spark, raw):
    with scratch_namespace(spark, "trial") as namespace:
        first_run = collect_rows(loading.load_all(raw, namespace, RUN_TIME))
        assert_same_rows(loading.load_all(raw, namespace, RUN_TIME), first_run)
        loaded = {name: namespace.table(name) for name in raw}

    assert constraints.find_value_violations(loaded, RULES).isEmpty()
    assert constraints.find_unique_violations(loaded, RULES).isEmpty()
    orphans_df = constraints.find_foreign_key_violations(loaded, RULES)
    assert orphans_df.where("column_name != 'manager_id'").isEmpty()
    assert_same_rows(loaded["staff"].select("created_at").distinct(), [(RUN_TIME,)])
    earliest_df = (
        loaded["enrollments"].where("student_id = 1").select("course_id", "enrolled_at")
    )
    assert_same_rows(earliest_df, [(1, date(2024, 1, 1))])


def test_rejected_rows_include_original_record_and_reason(spark, odd_dir):
    rejects = (
        academic_load_rejects(spark, odd_dir).where("table_name = 'students'").collect()
    )
    assert {
        json.loads(r.record)["student_id"]: (r.reason, r.detail) for r in rejects
    } == {
        2: ("bad_values", "name:not_null"),
        3: ("duplicates", "student_no"),
        4: ("duplicates", "email"),
        6: ("bad_values", "grade:check"),
        8: ("bad_values", "phone:length;grade:check"),
        9: ("bad_values", "student_no:not_null;email:not_null;grade:not_null"),
        -21: ("bad_references", "major_id"),
        12: ("bad_references", "major_id"),
        13: ("bad_references", "major_id"),
        2**63 - 1: ("bad_references", "major_id"),
    }


def test_delete_records_is_idempotent(raw, tmp_path):
    conditions = {"students": F.col("grade") == 4, "courses": F.col("code") == "DB"}
    first_run = maintenance.delete_records(raw, conditions, str(tmp_path / "once"))
    second_run = maintenance.delete_records(
        first_run, conditions, str(tmp_path / "twice")
    )
    deleted_counts = {
        name: raw[name].count() - df.count() for name, df in first_run.items()
    }
    assert deleted_counts == {"students": 1, "courses": 2, "enrollments": 10}
    for name, df in first_run.items():
        assert_same_rows(second_run[name], collect_rows(df))


def test_reassigning_to_unknown_major_is_a_no_op(raw, tmp_path):
    all_dates = (date(1900, 1, 1), date(2100, 1, 1))
    students_df = raw["students"]
    result_df = maintenance.reassign_cohort_major(
        students_df, raw["majors"], "??", all_dates, str(tmp_path / "new")
    )
    assert_same_rows(result_df, [(*row, False) for row in collect_rows(students_df)])


def test_generated_ids_are_consecutive_from_one(spark, raw, table):
    schema = "source_id bigint, student_no string"
    with scratch_namespace(spark, "trial") as namespace:
        maintenance.create_register(namespace, raw["students"].limit(0))
        for rows in ([(7, "b"), (8, None), (9, "B"), (6, "b")], [(1, "a")]):
            register_df = maintenance.register_students(
                namespace, table(schema, rows), RUN_TIME
            )
    assert_same_rows(
        register_df.select("id", "source_id", "created_at", "appended"),
        [
            (new_id, source_id, RUN_TIME, True)
            for new_id, source_id in enumerate([9, 6, 7, 8, 1], start=1)
        ],
    )


def test_merge_is_idempotent_and_rejects_out_of_order_batches(spark, table, tmp_path):
    early_date = date(2024, 1, 1)
    late_date = date(2025, 1, 1)
    score = Decimal(80)
    first_batch = [
        (1, 1, early_date, score, "B"),
        (1, 1, early_date, score, "A"),
        (1, 1, None, score + 9, "A"),
    ]
    first_batch += [(2, 1, late_date, score, "A"), (None, 1, early_date, None, None)]
    second_batch = [
        (2, 1, None, None, None),
        (3, 1, late_date, None, "C"),
        (3, 1, late_date, score, None),
    ]

    target = maintenance.EnrollmentTable(spark, str(tmp_path))
    for batch_id, rows in (
        (1, first_batch),
        (3, second_batch),
        (3, second_batch),
        (1, first_batch),
    ):
        target.merge(batch_id, table(SCHEMAS["enrollments"], rows))

    assert_same_rows(
        target.read(),
        [(*first_batch[1], 1, 1), (*second_batch[0], 1, 3), (*second_batch[2], 3, 3)],
    )
    assert_same_rows(target.set_aside(), [(*first_batch[4], 1)])
    with pytest.raises(CheckFailedError, match="after a later one"):
        target.merge(2, table(SCHEMAS["enrollments"], []))


def test_small_batch_rewrites_only_affected_bucket(spark, table, tmp_path):
    rows = [(student_id, 1, None, None, "A") for student_id in range(200)]
    maintenance.EnrollmentTable(spark, str(tmp_path), 4).merge(
        1, table(SCHEMAS["enrollments"], rows)
    )
    target = maintenance.EnrollmentTable(spark, str(tmp_path))
    target.merge(2, table(SCHEMAS["enrollments"], [(0, 1, None, None, "B")]))

    assert (
        len(list(tmp_path.glob("table/batch=2/bucket=*")))
        == len(target.superseded())
        == 1
    )
    expected = [(0, 1, None, None, "B", 1, 2), *((*row, 1, 1) for row in rows[1:])]
    assert_same_rows(target.read(), expected)


def test_duplicate_major_id_raises_instead_of_duplicating_students(spark, tmp_path):
    student = (1, "S1", "Ann", None, 7, None, None, None, None)
    data_dir = write_tables(
        tmp_path, students=[student], majors=[(7, "A", "a"), (7, "B", "b")]
    )
    with pytest.raises(PySparkException, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        student_major_codes(spark, data_dir).collect()


def test_enrollment_overview_is_sorted_by_student_id(spark, sample_dir):
    rows = student_enrollment_overview(spark, sample_dir).collect()
    ids = [
        row.enroll_student_id if row.student_id is None else row.student_id
        for row in rows
    ]
    assert ids == sorted(ids, key=lambda value: (value is None, value))


def test_logs_course_owners_missing_from_staff(spark, odd_dir, caplog):
    course_owner_report(spark, odd_dir)
    assert "not on the staff: [4, 8, 9]" in caplog.text


def test_days_since_joined_uses_current_date_by_default(raw):
    entry = (
        build_directory(raw["students"], raw["majors"]).where("student_id = 1").first()
    )
    elapsed = datetime.now(timezone.utc).date() - date(2026, 3, 1)
    assert entry.days_since_joined in (elapsed.days - 1, elapsed.days)
