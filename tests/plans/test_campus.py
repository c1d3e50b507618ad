"""Test relational queries on synthetic campus data against results derived from its formulas."""

from collections import Counter
from decimal import Decimal

import pytest

from tallyhouse.plans.samples.campus import write_campus
from tallyhouse.registry import get_query_registry


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a named query on a 1,000-student dataset and collects the rows."""
    data_dir = str(tmp_path_factory.mktemp("campus"))
    write_campus(spark, data_dir, 1000)
    return lambda name: get_query_registry()[name](spark, data_dir).collect()


@pytest.mark.parametrize(
    "name, rows",
    [
        ("student_courses", 2300),
        ("students_with_any_courses", 2400),
        ("enrollments_with_students", 2302),
        ("student_enrollment_overview", 2402),
        ("students_enrolled", 900),
        ("students_never_enrolled", 100),
        ("students_without_course", 893),
        ("course_candidates", 23_000),
        ("course_owner_report", 23),
        ("students_above_average", 495),
        ("academic_foreign_key_checks", 2),
        ("academic_row_checks", 0),
    ],
)
def test_row_counts(run, name, rows):
    assert len(run(name)) == rows


def test_gpa_tier_rollup_and_overall_average(run):
    rollup_rows = run("gpa_tier_rollup")
    subtotals = [row.student_count for row in rollup_rows if row.row_kind == "subtotal"]
    assert sorted(subtotals) == [20] + [196] * 5
    for tier, expected_count in {"low": 339, "middle": 199, "high": 462}.items():
        assert (
            sum(row.student_count for row in rollup_rows if row.gpa_tier == tier)
            == expected_count
        )
    assert {row.overall_avg_gpa for row in run("major_gap_to_average")} == {
        Decimal("3.44")
    }


def test_every_customer_has_six_orders(run):
    assert Counter(row.order_count for row in run("customer_order_totals")) == {6: 500}


def test_org_hierarchy_depths_and_direct_reports(run):
    assert Counter(row.depth for row in run("org_paths")) == {0: 1, 1: 40, 2: 270}
    assert dict(run("staff_direct_reports")) == {
        1: 40,
        **dict.fromkeys(range(2, 11), 30),
    }
