"""Tests for the physical plan properties that determine whether queries scale on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.registry import get_query_registry
from tallyhouse.session import temporary_settings
from tallyhouse.sources.tables import load_table, save_table
from tests.support.comparison import collect_rows
from tests.support.plans import NO_AUTO_BROADCAST, physical_plan

QUERIES = get_query_registry()

# With adaptive query execution (AQE) disabled, each query must handle key skew itself.
NO_BROADCAST_NO_AQE = {**NO_AUTO_BROADCAST, "spark.sql.adaptive.enabled": "false"}
SKEWED_ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def skewed_dir(spark, sample_dir, tmp_path_factory):
    """Write sample tables skewed towards one student, one manager and one viewer-title pair."""
    data_dir = str(tmp_path_factory.mktemp("skewed"))
    skew_exprs_by_table = {
        "students": None,
        "courses": None,
        "enrollments": ["5L AS student_id", "1L AS course_id"],
        "staff": ["id + 10000 AS emp_id", "2L AS manager_id"],
        "viewing_history": ["1L AS viewer_id", "'Film' AS title"],
    }
    for name, skew_exprs in skew_exprs_by_table.items():
        df = load_table(spark, sample_dir, name)
        if skew_exprs:
            hot_key_df = spark.range(SKEWED_ROW_COUNT, numPartitions=8).selectExpr(
                *skew_exprs
            )
            df = df.unionByName(hot_key_df, allowMissingColumns=True)
        save_table(df, data_dir, name)
    return data_dir


def test_event_summary_prunes_columns_and_pushes_down_filter(spark, sample_dir):
    plan = physical_plan(QUERIES["event_summary"](spark, sample_dir))
    assert "ReadSchema: struct<event_type:string,amount:double>" in plan
    assert "GreaterThan(amount,0.0)" in plan
    assert "partial_avg" in plan


@pytest.mark.parametrize(
    "name",
    ["log_report", "log_counts", "log_heavy_ips_approx", "log_distinct_ips_approx"],
)
def test_log_table_is_scanned_once(spark, sample_dir, name):
    plan = physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert "user_agent" not in plan


@pytest.mark.parametrize(
    "name", ["log_report", "top_students_per_major", "viewing_top_titles"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial", physical_plan(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize("name", ["order_running_total", "customer_running_total"])
def test_running_totals_partition_orders_by_range_bucket(spark, sample_dir, name):
    plan = physical_plan(QUERIES[name](spark, sample_dir))
    assert re.search(r"Exchange (\w+\(\w+)", plan)[1] == "hashpartitioning(_range"


@pytest.mark.parametrize(
    "name, table, scans",
    [("order_running_total", "orders", 2), ("academic_transcript", "enrollments", 1)],
)
def test_large_tables_have_no_redundant_scans(spark, sample_dir, name, table, scans):
    with temporary_settings(
        spark, {**NO_BROADCAST_NO_AQE, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        assert (
            physical_plan(QUERIES[name](spark, sample_dir)).count(f"sf0.01/{table}")
            == scans
        )


@pytest.mark.parametrize(
    "name",
    [
        "course_candidates",
        "sales_region_category_pivot",
        "students_above_average",
        "churn_contract_chi2",
        "viewing_weekend_ttest",
        "users_validation_errors",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, sample_dir, name):
    plan = physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", plan)


def test_each_document_is_parsed_once(spark, sample_dir):
    plan = physical_plan(QUERIES["users_validation_errors"](spark, sample_dir))
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [
        "student_courses",
        "students_with_any_courses",
        "enrollments_with_students",
        "student_enrollment_overview",
        "academic_grade_bands",
        "staff_managers",
        "viewing_classify_titles",
    ],
)
def test_hot_key_rows_are_spread_across_partitions(spark, skewed_dir, name):
    with temporary_settings(spark, NO_BROADCAST_NO_AQE):
        partition_sizes = Counter(
            collect_rows(
                QUERIES[name](spark, skewed_dir).select(F.spark_partition_id())
            )
        )
    assert partition_sizes.total() > SKEWED_ROW_COUNT
    assert max(partition_sizes.values()) < 0.6 * SKEWED_ROW_COUNT
