"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from functools import partial

import pytest

from tallyhouse.registry import get_query_registry
from tallyhouse.session import run_concurrently, temporary_settings
from tests.support.comparison import assert_matches_sql, find_reference_sql
from tests.support.plans import NO_AUTO_BROADCAST

REFERENCE_SQL = {
    name: statement
    for name, query in get_query_registry().items()
    if (statement := find_reference_sql(query))
}


def _assert_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        get_query_registry()[name](spark, data_dir), data_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    data_dirs = (sample_dir, odd_dir, empty_dir)
    run_concurrently(
        spark,
        (
            partial(_assert_query_matches_sql, spark, data_dir, name)
            for data_dir in data_dirs
        ),
    )


@pytest.mark.parametrize(
    "name",
    [
        "academic_cascade_delete",
        "academic_foreign_key_checks",
        "academic_load",
        "academic_transcript",
        "churn_box_stats",
        "org_team_sizes",
        "sales_high_value_flags",
        "student_enrollment_overview",
        "students_above_major_average",
        "viewing_classify_titles",
    ],
)
def test_query_matches_reference_sql_without_auto_broadcast(spark, sample_dir, name):
    with temporary_settings(spark, NO_AUTO_BROADCAST):
        _assert_query_matches_sql(spark, sample_dir, name)
