"""End-to-end tests for the sales jobs, and accuracy tests for the approximate cleaning limits."""

import math

import pytest

from tallyhouse.errors import MissingInputError
from tallyhouse.plans.sales import cleaning, queries, report, sql
from tallyhouse.sources.files import store
from tallyhouse.sources.reports import ReportStore
from tallyhouse.sources.tables import load_table
from tests.support.comparison import assert_matches_sql, assert_same_rows, run_sql


def _assert_within_rank_error(estimate, values, probability):
    sorted_values, size = sorted(values), len(values)
    min_rank = max(math.floor((probability - 0.001) * size), 1)
    max_rank = min(math.ceil((probability + 0.001) * size + 1), size)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approximate_limits_are_within_rank_error(spark, data_dir):
    rows = queries.sales_cleaning_limits_approx(spark, data_dir).collect()
    limits = {(statistic, subject): estimate for statistic, subject, estimate in rows}
    orders_pdf = cleaning.cast_columns(
        load_table(spark, data_dir, "sales_raw")
    ).toPandas()

    medians = {}
    for category, prices in (
        orders_pdf.dropna(subset="unit_price").groupby("category").unit_price
    ):
        medians[category] = limits.pop(("median", category))
        _assert_within_rank_error(medians[category], prices, 0.5)
    orders_pdf["unit_price"] = orders_pdf.unit_price.fillna(
        orders_pdf.category.map(medians)
    )
    for subject in ("quantity", "unit_price"):
        values = orders_pdf[subject].dropna()
        if len(values):
            q1, q3, low, high = (
                limits.pop((s, subject)) for s in ("q1", "q3", "low", "high")
            )
            _assert_within_rank_error(q1, values, 0.25)
            _assert_within_rank_error(q3, values, 0.75)
            assert (low, high) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert not limits


@pytest.mark.parametrize("exact", [True, False])
def test_cleaning_counts_prices_still_missing_after_imputation(
    spark, odd_dir, tmp_path, exact
):
    raw_df = load_table(spark, odd_dir, "sales_raw")
    result = cleaning.run_cleaning(raw_df, str(tmp_path / "orders"), exact=exact)
    assert (result.row_count, result.missing_prices) == (raw_df.count(), 2)


def test_wide_pivot_matches_long_format(spark, odd_dir):
    _, long_rows = run_sql(odd_dir, sql.SALES_REGION_CATEGORY_PIVOT)
    categories = sorted({category for _, category, _ in long_rows})
    wide_rows = queries.sales_region_category_wide(spark, odd_dir).collect()
    assert_same_rows(
        [(row[0], *cell) for row in wide_rows for cell in zip(categories, row[1:])],
        long_rows,
    )


def test_report_runs_from_csv_append_to_history(spark, odd_dir, tmp_path):
    exports_dir = str(tmp_path / "exports")
    reports_dir = str(tmp_path / "reports")
    with pytest.raises(MissingInputError, match="exports"):
        report.run_report(spark, report.ReportSettings(exports_dir, reports_dir))

    store(load_table(spark, odd_dir, "sales_raw"), exports_dir, "csv")
    first_df = report.run_report(
        spark, report.ReportSettings(exports_dir, reports_dir), "20200101_000000"
    )
    second_df = report.run_report(
        spark, report.ReportSettings(exports_dir, reports_dir, top_categories=2)
    )

    assert_matches_sql(first_df, odd_dir, sql.SALES_REPORT)
    assert second_df.where("section = 'category'").count() == 2
    assert len(ReportStore(spark, reports_dir).stamps(report.REPORT_TABLE)) == 2
