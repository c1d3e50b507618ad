"""Per-account viewing metrics.

The functions take parsed rows (see :mod:`tallyhouse.plans.viewing.parsing`), either one per view
or pre-aggregated with a ``views`` count column. They aggregate before shuffling, so data skew from
a very active account does not cause a straggler task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import WEEKDAY_NAMES, is_weekend, weekday_name
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.pivots import pivot_sum
from tallyhouse.operators.ranges import SortKey, descending
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.significance import chi_square_uniform, welch_t_test
from tallyhouse.plans.viewing.parsing import has_episode_marker, show_key
from tallyhouse.workspace import materialize

TOP_TITLES = 10
TOP_BINGES = 5
BINGE_EPISODES = 3
CATEGORIES = ("series", "film", "unknown")

_BINGE_SORT_KEYS = (descending("episodes"), SortKey("watched_on"), SortKey("show_key"))
_MONTH_COLUMNS = {month: f"m{month:02d}" for month in range(1, 13)}

_CATEGORY_EXPR = """CASE WHEN show_key = '' THEN 'unknown'
                    WHEN views > 1 OR marked THEN 'series'
                    ELSE 'film' END AS category"""


def count_views_by_show(views: DataFrame) -> DataFrame:
    """Return ``views`` and ``category`` for each viewer and show.

    A show is unknown if its key is empty, a series if the viewer watched it more than once or its
    title contains an episode marker, and a film otherwise.
    """
    counts = views.groupBy("viewer_id", "show_key").agg(
        _build_view_count_expr(views), F.expr("bool_or(marked) AS marked")
    )
    return counts.selectExpr("viewer_id", "show_key", _CATEGORY_EXPR, "views")


def classify_views(history: DataFrame) -> DataFrame:
    """Add ``show_key`` and the show's ``category`` to every row of a raw viewing history."""
    keyed = history.fillna({"title": ""}).withColumn(
        "show_key", show_key(F.col("title"))
    )
    with_counts = with_group_aggregates(
        keyed, ["viewer_id", "show_key"], views="count(*)"
    )
    # Defer the expensive episode marker regex so that it only runs on shows that occur once.
    with_markers = with_counts.withColumn("marked", has_episode_marker(F.col("title")))
    return with_markers.selectExpr(*keyed.columns, _CATEGORY_EXPR)


def top_titles(show_counts: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    """Return each viewer's top ``k`` named shows from the output of :func:`count_views_by_show`."""
    named_shows = show_counts.where("show_key != ''")
    top_shows = top_per_group(
        named_shows, ["viewer_id"], [F.desc("views"), "show_key"], k
    )
    return top_shows.select("viewer_id", "place", "show_key", "category", "views")


def get_top_title_changes(
    views: DataFrame, years: tuple[int, int], k: int = TOP_TITLES
) -> DataFrame:
    """Return shows in a viewer's top ``k`` for only one of two years, given in ``only_in``."""
    counts = (
        views.withColumn("year", F.year("watched_on"))
        .where(F.col("year").isin(*years) & (F.col("show_key") != ""))
        .groupBy("viewer_id", "year", "show_key")
        .agg(_build_view_count_expr(views))
    )
    return (
        top_per_group(counts, ["viewer_id", "year"], [F.desc("views"), "show_key"], k)
        .groupBy("viewer_id", "show_key")
        .agg(
            F.expr("if(count(*) = 1, max(year), NULL) AS only_in"),
            F.expr("max(views) AS views"),
        )
        .where("only_in IS NOT NULL")
    )


def binges(views: DataFrame, min_episodes: int = BINGE_EPISODES) -> DataFrame:
    """Find shows a viewer watched at least ``min_episodes`` of on one date (batch or streaming)."""
    return (
        views.where("show_key != '' AND watched_on IS NOT NULL")
        .groupBy("viewer_id", "show_key", "watched_on")
        .agg(_build_view_count_expr(views, "episodes"))
        .where(f"episodes >= {min_episodes:d}")
    )


def rank_binges(binges_df: DataFrame) -> DataFrame:
    """Rank all of each viewer's binges by descending episode count, adding ``place``."""
    ranked = with_row_number(
        materialize(binges_df), _BINGE_SORT_KEYS, "place", by=["viewer_id"]
    )
    return ranked.withColumn("place", F.expr("int(place)"))


def top_binges(binges_df: DataFrame, k: int = TOP_BINGES) -> DataFrame:
    """Return each viewer's top ``k`` rows of :func:`rank_binges` without ranking the rest."""
    return top_per_group(
        binges_df, ["viewer_id"], [key.order() for key in _BINGE_SORT_KEYS], k
    )


def count_daily_views(views: DataFrame) -> DataFrame:
    """Count ``views`` per viewer and date, omitting dates with no views."""
    return _count_dated_views(views, "viewer_id", "watched_on")


def yearly_counts(views: DataFrame) -> DataFrame:
    """Count ``views`` per viewer and ``view_year``."""
    return _count_dated_views(
        views, "viewer_id", F.expr("year(watched_on) AS view_year")
    )


def unreadable_dates(views: DataFrame) -> DataFrame:
    """Count the raw rows excluded from all date-based metrics because of an unparseable date."""
    undated = views.where("watched_on IS NULL")
    return undated.groupBy("viewer_id", "title", "view_date").agg(
        _build_view_count_expr(views)
    )


def get_date_spans(views: DataFrame) -> DataFrame:
    """Return each viewer's first date, last date and span in days, or nulls if no date is valid."""
    date_bounds = views.groupBy("viewer_id").agg(
        F.expr("min(watched_on) AS first_date"), F.expr("max(watched_on) AS last_date")
    )
    return date_bounds.selectExpr("*", "datediff(last_date, first_date) AS span_days")


def build_calendar_matrix(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot view counts by weekday and month across all years, filling empty cells with zero.

    Returns seven rows for each group that has a dated view, or seven in total if ``by`` is empty.
    """
    weekday = F.weekday("watched_on")
    month = F.month("watched_on")
    counts = _count_dated_views(
        views, *by, weekday.alias("weekday_no"), month.alias("month")
    )
    groups = counts.groupBy(*by).agg(F.expr("0 * sum(views) AS views"))
    weekday_spine = groups.selectExpr("*", "explode(sequence(0, 6)) AS weekday_no")
    padded = counts.unionByName(weekday_spine, allowMissingColumns=True)
    matrix = pivot_sum(
        padded, [*by, "weekday_no"], "month", _MONTH_COLUMNS, F.col("views")
    )
    month_cols = list(_MONTH_COLUMNS.values())
    return matrix.withColumn(
        "weekday_name", weekday_name(F.col("weekday_no"))
    ).selectExpr(
        *by,
        "weekday_no",
        "weekday_name",
        *month_cols,
        f"{' + '.join(month_cols)} AS views",
    )


def run_weekend_t_test(views: DataFrame) -> DataFrame:
    """Run Welch's t-test per viewer, comparing daily views on weekends and working days.

    Only dates with at least one view are observations, so this compares views per active day, not
    how often a viewer is active.
    """
    weekend_flag = is_weekend(F.col("watched_on"))
    results = welch_t_test(
        count_daily_views(views), F.col("views"), weekend_flag, ["viewer_id"]
    )
    return results.withColumnsRenamed(
        {
            "first_size": "weekend_days",
            "second_size": "working_days",
            "first_mean": "weekend_mean",
            "second_mean": "working_mean",
        }
    )


def run_weekday_chi_square(views: DataFrame) -> DataFrame:
    """Run a chi-square test per viewer for a uniform distribution of views across the week."""
    counts = _count_dated_views(views, "viewer_id", F.weekday("watched_on"))
    results = chi_square_uniform(counts, "views", len(WEEKDAY_NAMES), ["viewer_id"])
    return results.withColumnRenamed("total", "views")


def _count_dated_views(views: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        views.where("watched_on IS NOT NULL")
        .groupBy(*keys)
        .agg(_build_view_count_expr(views))
    )


def _build_view_count_expr(views: DataFrame, alias: str = "views") -> Column:
    return F.expr(
        f"{'sum(views)' if 'views' in views.columns else 'count(*)'} AS {alias}"
    )
