"""Queries over the ``viewing_history`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_weekend
from tallyhouse.plans.viewing import analysis
from tallyhouse.plans.viewing.parsing import with_dates, with_shows
from tallyhouse.plans.viewing.report import publish_review
from tallyhouse.sources.reports import ReportStore
from tallyhouse.sources.tables import load_table
from tallyhouse.workspace import new_scratch_path


def viewing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account: views, date span, categories, binges, weekend and weekday tests."""
    store = ReportStore(spark, new_scratch_path(spark, "reviews"))
    return publish_review(_load_history(spark, data_dir), store)["summary"]


def viewing_classify_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the show from every viewed title and classify the row as series, film or unknown."""
    return analysis.classify_views(_load_history(spark, data_dir))


def viewing_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's ten most watched shows with their category."""
    return analysis.top_titles(
        analysis.count_views_by_show(with_shows(_load_history(spark, data_dir)))
    )


def viewing_top_title_changes(
    spark: SparkSession, data_dir: str, *, years: tuple[int, int] = (2024, 2025)
) -> DataFrame:
    """Return the shows that entered or left each viewer's top ten between two years."""
    return analysis.get_top_title_changes(
        with_shows(_load_history_with_dates(spark, data_dir)), years
    )


def viewing_binge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each viewer's binges: three or more episodes of one show on one date."""
    return analysis.rank_binges(
        analysis.binges(with_shows(_load_history_with_dates(spark, data_dir)))
    )


def viewing_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per viewer and calendar year."""
    return analysis.yearly_counts(_load_history_with_dates(spark, data_dir))


def viewing_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per viewer and date, the observations used by the weekend t-test."""
    daily_counts = analysis.count_daily_views(_load_history_with_dates(spark, data_dir))
    return daily_counts.withColumn("is_weekend", is_weekend(F.col("watched_on")))


def viewing_date_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range covered by each viewer's export."""
    return analysis.get_date_spans(_load_history_with_dates(spark, data_dir))


def viewing_unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with unparseable dates and their occurrence counts."""
    return analysis.unreadable_dates(_load_history_with_dates(spark, data_dir))


def viewing_calendar_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views across all viewers for the weekday-by-month heat map."""
    return analysis.build_calendar_matrix(_load_history_with_dates(spark, data_dir))


def viewing_calendar_per_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each viewer's views by weekday and month, including all seven weekdays."""
    return analysis.build_calendar_matrix(
        _load_history_with_dates(spark, data_dir), ["viewer_id"]
    )


def viewing_weekend_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each viewer's mean daily views differ between weekends and working days."""
    return analysis.run_weekend_t_test(_load_history_with_dates(spark, data_dir))


def viewing_weekday_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each viewer's views are uniformly distributed across the days of the week."""
    return analysis.run_weekday_chi_square(_load_history_with_dates(spark, data_dir))


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "viewing_history")


def _load_history_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_dates(_load_history(spark, data_dir))
