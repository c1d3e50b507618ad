"""Build and publish the recurring sales report."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import check
from tallyhouse.operators.pivots import (
    fill_missing_cells,
    join_column_blocks,
    wide_blocks,
)
from tallyhouse.operators.ranking import rank_summary, top_per_group
from tallyhouse.plans.sales.analysis import aggregate_revenue
from tallyhouse.plans.sales.cleaning import clean_orders, read_orders
from tallyhouse.sources import files
from tallyhouse.sources.reports import ReportStore, current_run_stamp
from tallyhouse.workspace import materialize

logger = logging.getLogger(__name__)

REPORT_TABLE = "sales_report"
TOP_CATEGORIES = 5


@dataclass(frozen=True)
class ReportSettings:
    """Report configuration: CSV input path and layout, output directory, and category limit."""

    input_path: str
    output_dir: str
    top_categories: int = TOP_CATEGORIES
    layout: files.CsvLayout = files.CsvLayout()


@dataclass(frozen=True)
class RevenuePivot:
    """Revenue by region and category, in long (``grid``) and wide format."""

    grid: DataFrame
    wide_blocks: list[DataFrame]

    @property
    def wide(self) -> DataFrame:
        """All column blocks joined into a single wide DataFrame."""
        return join_column_blocks(self.wide_blocks)


def run_report(
    spark: SparkSession, settings: ReportSettings, run_stamp: str | None = None
) -> DataFrame:
    """Run the job end to end, from CSV exports to the saved report. Entry point for schedulers."""
    raw_df = read_orders(spark, settings.input_path, settings.layout)
    report_store = ReportStore(spark, settings.output_dir)
    return publish_report(
        raw_df, report_store, run_stamp or current_run_stamp(), settings.top_categories
    )


def publish_report(
    raw_df: DataFrame,
    report_store: ReportStore,
    run_stamp: str,
    top_categories: int = TOP_CATEGORIES,
) -> DataFrame:
    """Clean raw orders, save their report under ``run_stamp``, and return the saved report."""
    saved_df = report_store.save(
        REPORT_TABLE, run_stamp, build_report(clean_orders(raw_df), top_categories)
    )
    check(
        run_stamp in report_store.stamps(REPORT_TABLE),
        f"The report of {run_stamp} was not stored",
    )
    check(not saved_df.isEmpty(), f"The stored report of {run_stamp} is empty")
    logger.info("Stored the sales report of %s in %s", run_stamp, report_store.folder)
    return saved_df


def build_report(
    orders_df: DataFrame, top_categories: int = TOP_CATEGORIES
) -> DataFrame:
    """Compute three KPIs, the top categories and revenue per region in one pass over the orders.

    Each row has ``section``, ``place``, ``label``, ``figure`` and the formatted ``figure_text``.
    """
    totals_df = _aggregate_by_section(orders_df)
    metrics_df = totals_df.selectExpr(
        "section",
        """inline(if(section = 'kpi',
            array(
                (1, 'total_revenue', double(revenue), 0),
                (2, 'order_count', double(orders), 0),
                (3, 'mean_order_amount', bround(try_divide(revenue, priced), 1), 1)
            ),
            array((0, string(label), double(revenue), 0))
        )) AS (position, label, figure, decimals)""",
    )
    order_by = ["position", F.desc("figure"), "label"]
    # Put each non-category row in its own group so the top-N limit only applies to categories.
    group_keys = ["section", F.expr("if(section = 'category', NULL, label)")]
    top_n_df = top_per_group(metrics_df, group_keys, order_by, max(top_categories, 1))
    top_n_df = top_n_df.where(f"section != 'category' OR place <= {top_categories:d}")
    return rank_summary(top_n_df, order_by, by=["section"]).selectExpr(
        "section",
        "place",
        "label",
        "figure",
        "format_number(figure, decimals) AS figure_text",
    )


def publish_pivot(orders_df: DataFrame, output_dir: str) -> RevenuePivot:
    """Pivot revenue, filling empty cells with zero, and write the wide format as Parquet.

    Each column block is written to its own ``columns-N`` table, so the column count is unlimited.
    """
    revenue_df = materialize(aggregate_revenue(orders_df))
    pivot_columns = ("region", "category", "revenue")
    block_dfs = [
        files.store(block_df, f"{output_dir}/columns-{index}")
        for index, block_df in enumerate(wide_blocks(revenue_df, *pivot_columns))
    ]
    return RevenuePivot(fill_missing_cells(revenue_df, *pivot_columns), block_dfs)


def _aggregate_by_section(orders_df: DataFrame) -> DataFrame:
    subtotals_df = orders_df.groupBy("region", "category").agg(
        F.expr("coalesce(sum(amount), 0) AS revenue"),
        F.expr("count(*) AS orders"),
        F.expr("count(amount) AS priced"),
    )
    measures = ("revenue", "orders", "priced")
    stack_expr = "stack(3, 'kpi', '', 'category', category, 'region', region) AS (section, label)"
    return (
        subtotals_df.selectExpr(stack_expr, *measures)
        .union(orders_df.sparkSession.sql("VALUES ('kpi', '', 0d, 0L, 0L)"))
        .where("label IS NOT NULL")
        .groupBy("section", "label")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
