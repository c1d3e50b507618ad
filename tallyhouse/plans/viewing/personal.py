"""Build a single-table viewing review from one user's raw CSV export."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import check
from tallyhouse.functions.dates import WEEKDAY_NAMES
from tallyhouse.operators.ranking import rank_summary
from tallyhouse.plans.viewing.analysis import CATEGORIES, TOP_TITLES
from tallyhouse.plans.viewing.report import publish_review
from tallyhouse.sources.files import CsvLayout, read_csv
from tallyhouse.sources.reports import ReportStore, current_run_stamp

REVIEW_TABLE = "review"

_SECTIONS = ("kpi", "test", "category", "year", "weekday", "title", "binge")


def review_export(
    spark: SparkSession,
    path: str,
    output_dir: str,
    *,
    top: int = TOP_TITLES,
    stamp: str | None = None,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Build, save and return the review of a CSV file or directory with a ``Title,Date`` header.

    The sections are the KPIs, the p-values of the weekend and weekday tests, view counts by
    category, year and weekday, the ``top`` titles with their category as ``detail``, and the
    longest binges with their date. The :func:`publish_review` tables are saved alongside it under
    the same run stamp, with the counts by weekday and month in ``calendar``. Previous runs are
    preserved.
    """
    export_df = read_csv(spark, path, "title string, view_date string", layout)
    store = ReportStore(spark, output_dir)
    stamp = stamp or current_run_stamp()
    tables = publish_review(
        export_df.withColumn("viewer_id", F.expr("1L")), store, stamp, top
    )
    review = store.save(REVIEW_TABLE, stamp, _union_sections(tables))
    check(not review.isEmpty(), f"The review stored in {output_dir} is empty")
    return review


def _union_sections(tables: Mapping[str, DataFrame]) -> DataFrame:
    summary = tables["summary"]
    kpi_exprs = {
        "views": _total("views"),
        "span_days": "sum(span_days)",
        "binges": _total("binges"),
        "distinct_titles": _total("distinct_titles"),
    }
    weekday_exprs = {
        day: _total(f"if(weekday_name = '{day}', views, 0)") for day in WEEKDAY_NAMES
    }
    ranked_years = rank_summary(tables["yearly_counts"], ["view_year"])
    section_dfs = (
        _unpivot_aggregates(summary, "figure", kpi_exprs),
        _unpivot_aggregates(
            summary,
            "p_value",
            {name: f"max({name})" for name in ("weekend_p", "weekday_p")},
        ),
        _unpivot_aggregates(
            summary, "figure", {name: _total(f"{name}_views") for name in CATEGORIES}
        ),
        ranked_years.selectExpr(
            "place", "string(view_year) AS label", "views AS figure"
        ),
        _unpivot_aggregates(tables["calendar"], "figure", weekday_exprs),
        tables["top_titles"].selectExpr(
            "place", "show_key AS label", "category AS detail", "views AS figure"
        ),
        tables["top_binges"].selectExpr(
            "place",
            "show_key AS label",
            "string(watched_on) AS detail",
            "episodes AS figure",
        ),
    )
    sections = (
        df.withColumn("section", F.lit(name))
        for name, df in zip(_SECTIONS, section_dfs)
    )
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections)
        .select("section", "place", "label", "detail", "figure", "p_value")
        .coalesce(1)
        .sortWithinPartitions(
            F.array_position(F.lit([*_SECTIONS]), F.col("section")), "place"
        )
    )


def _unpivot_aggregates(
    df: DataFrame, value_col: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Return one row per label with its aggregate value, even if the input is empty."""
    stack_args = ", ".join(
        f"{position}, '{label}', {expr}"
        for position, (label, expr) in enumerate(aggregates.items(), 1)
    )
    return df.selectExpr(
        f"stack({len(aggregates)}, {stack_args}) AS (place, label, {value_col})"
    )


def _total(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)"
