"""Queries over the ``sales_raw`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.counting import count_by_dimensions
from tallyhouse.operators.profiling import profile_text
from tallyhouse.plans.sales import analysis, cleaning, report
from tallyhouse.sources.reports import ReportStore, current_run_stamp
from tallyhouse.sources.tables import load_table
from tallyhouse.workspace import new_scratch_path

REGIONAL_MANAGERS = {
    "Norvale": "Kelra Osuth",
    "Estmere": "Vexa Dorel",
    "Sudholm": "Pelmir Zoa",
    "Westrow": "Ithna Gorwen",
    "Midlark": "Sulta Fenor",
}


def sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw orders: missing and unparseable values, and numeric column distributions."""
    return profile_text(_load_raw_orders(spark, data_dir), cleaning.NUMERIC_COLUMNS)


def sales_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per distinct region and category value to reveal inconsistent spellings."""
    orders_df = cleaning.cast_columns(_load_raw_orders(spark, data_dir))
    return count_by_dimensions(
        orders_df, {name: F.col(name) for name in ("region", "category")}, "orders"
    )


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast columns, impute nulls, clip outliers and derive the net amount, keeping every row."""
    return cleaning.run_cleaning(
        _load_raw_orders(spark, data_dir), new_scratch_path(spark, "orders")
    ).rows


def sales_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null counts and min/max values before and after cleaning."""
    return cleaning.audit_cleaning(_load_raw_orders(spark, data_dir))


def sales_cleaning_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact imputation values and clipping bounds used for cleaning."""
    return cleaning.limits_to_dataframe(
        cleaning.RECIPE.learn(cleaning.cast_columns(_load_raw_orders(spark, data_dir)))
    )


def sales_cleaning_limits_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation values and clipping bounds from sketches, with minimal shuffle."""
    return cleaning.limits_to_dataframe(
        cleaning.RECIPE.estimate(
            cleaning.cast_columns(_load_raw_orders(spark, data_dir))
        )
    )


def sales_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue, with the count, mean and exact median of their order amounts."""
    return analysis.summarize_by_category(_load_cleaned_orders(spark, data_dir))


def sales_region_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue in long format, with one row for every region and category combination."""
    return report.publish_pivot(
        _load_cleaned_orders(spark, data_dir), new_scratch_path(spark, "pivot")
    ).grid


def sales_region_category_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue in wide format, with one row per region and one column per category."""
    return report.publish_pivot(
        _load_cleaned_orders(spark, data_dir), new_scratch_path(spark, "pivot")
    ).wide


def sales_manager_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its regional manager, failing if the row count changes."""
    orders_df = _load_cleaned_orders(spark, data_dir).select(
        "order_id", "region", "amount"
    )
    return analysis.join_managers(orders_df, REGIONAL_MANAGERS).rows


def sales_high_value_flags(
    spark: SparkSession, data_dir: str, *, uplift_region: str = "Norvale"
) -> DataFrame:
    """Flag order amounts above one million and compute a 10% uplift for ``uplift_region``."""
    orders_df = _load_cleaned_orders(spark, data_dir).select(
        "order_id", "region", "amount"
    )
    return analysis.apply_region_uplift(
        analysis.flag_high_value(orders_df), uplift_region
    )


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the KPIs, the top five categories and the revenue per region."""
    report_store = ReportStore(spark, new_scratch_path(spark, "reports"))
    return report.publish_report(
        _load_raw_orders(spark, data_dir), report_store, current_run_stamp()
    )


def _load_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sales_raw")


def _load_cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(_load_raw_orders(spark, data_dir))
