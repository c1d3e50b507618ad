"""Build each account's viewing review from a single scan of the exports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.significance import SIGNIFICANCE_LEVEL
from tallyhouse.plans.viewing import analysis
from tallyhouse.plans.viewing.parsing import with_dates, with_shows
from tallyhouse.sources.reports import ReportStore, current_run_stamp
from tallyhouse.workspace import materialize

logger = logging.getLogger(__name__)


def publish_review(
    history: DataFrame,
    store: ReportStore,
    stamp: str | None = None,
    top: int = analysis.TOP_TITLES,
) -> dict[str, DataFrame]:
    """Save the review tables under the run stamp and return the saved tables by name.

    The tables are ``summary`` (one row per viewer), ``top_titles`` (``top`` per viewer),
    ``top_binges``, ``yearly_counts``, ``calendar`` (views by weekday, in total and per month) and
    ``unreadable_dates`` (rows excluded from date-based metrics, with occurrence counts).
    """
    view_counts = _aggregate_views(history)
    show_counts = materialize(analysis.count_views_by_show(view_counts))
    # Views are already aggregated by show and date, so filter out most rows before the shuffle.
    binges = analysis.binges(
        view_counts.where(F.col("views") >= analysis.BINGE_EPISODES)
    )
    tables = {
        "summary": _build_summary(view_counts, show_counts, binges),
        "top_titles": analysis.top_titles(show_counts, top),
        "top_binges": analysis.top_binges(binges),
        "yearly_counts": analysis.yearly_counts(view_counts),
        "calendar": analysis.build_calendar_matrix(view_counts, ["viewer_id"]),
        "unreadable_dates": analysis.unreadable_dates(view_counts),
    }
    return store.save_all(stamp or current_run_stamp(), tables)


def _aggregate_views(history: DataFrame) -> DataFrame:
    """Count views per viewer, show and date, keeping raw text only if the date is unparseable."""
    raw_columns = {
        name: F.expr(f"if(watched_on IS NULL, {name}, NULL)")
        for name in ("title", "view_date")
    }
    aggregated = (
        with_dates(with_shows(history))
        .withColumns(raw_columns)
        .groupBy("viewer_id", "show_key", "watched_on", *raw_columns)
        .agg(F.expr("count(*) AS views"), F.expr("bool_or(marked) AS marked"))
    )
    view_counts = materialize(aggregated)
    if (
        undated_count := view_counts.where("watched_on IS NULL")
        .agg(F.sum("views"))
        .first()[0]
    ):
        logger.warning("%d viewing rows have an unreadable date", undated_count)
    return view_counts


def _build_summary(
    view_counts: DataFrame, show_counts: DataFrame, binges: DataFrame
) -> DataFrame:
    summary = show_counts.groupBy("viewer_id").agg(
        F.expr("sum(views) AS views"),
        *(
            F.expr(f"sum(if(category = '{category}', views, 0)) AS {category}_views")
            for category in analysis.CATEGORIES
        ),
        F.expr("count_if(show_key != '') AS distinct_titles"),
        F.expr(
            "min_by(show_key, (-views, show_key)) FILTER (WHERE show_key != '') AS top_title"
        ),
    )
    for metric_df in (
        analysis.get_date_spans(view_counts).select("viewer_id", "span_days"),
        binges.groupBy("viewer_id").agg(F.expr("count(*) AS binges")),
        analysis.run_weekend_t_test(view_counts).selectExpr(
            "viewer_id", "p_value AS weekend_p"
        ),
        analysis.run_weekday_chi_square(view_counts).selectExpr(
            "viewer_id", "p_value AS weekday_p"
        ),
    ):
        summary = summary.join(metric_df, "viewer_id", "left")
    return summary.fillna({"binges": 0}).selectExpr(
        "*",
        f"weekend_p < {SIGNIFICANCE_LEVEL} AS weekend_differs",
        f"weekday_p < {SIGNIFICANCE_LEVEL} AS weekdays_uneven",
    )
