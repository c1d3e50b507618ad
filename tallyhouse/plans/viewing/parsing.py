"""Parse show keys and dates from raw viewing exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_short_date
from tallyhouse.functions.text import strip
from tallyhouse.operators.rows import with_columns_no_pushdown
from tallyhouse.sources.files import CsvLayout, read_csv
from tallyhouse.sources.tables import SCHEMAS

# Regexes that identify Korean or English episode titles. They match Unicode digits and whitespace.
EPISODE_MARKERS = (
    r"\p{Nd}[화회]\z",
    r"(시즌|파트|Season|Class)\p{IsWhite_Space}*\p{Nd}",
    r"\p{Nd}기[:：]",
    r"Episode",
    r"\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}",
)


def read_exports(
    spark: SparkSession, path: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read CSV viewing exports.

    Exports with only ``Title`` and ``Date`` columns default to viewer 1, unless they are in
    partition directories such as ``viewer_id=7``.
    """
    return read_csv(
        spark, path, SCHEMAS["viewing_history"], layout, defaults={"viewer_id": 1}
    )


def show_key(title: Column) -> Column:
    """Extract the show key from a title: the trimmed text before the first ``": "``."""
    return F.coalesce(strip(F.substring_index(title, ": ", 1)), F.lit(""))


def has_episode_marker(title: Column) -> Column:
    """Return whether a title matches any of the episode marker patterns."""
    return title.rlike("|".join(EPISODE_MARKERS))


def with_shows(history: DataFrame) -> DataFrame:
    """Add ``show_key`` (empty if the title has no show name) and the episode flag ``marked``."""
    keyed = with_columns_no_pushdown(history, {"show_key": show_key(F.col("title"))})
    return keyed.withColumn("marked", has_episode_marker(F.col("title")))


def with_dates(history: DataFrame) -> DataFrame:
    """Add ``watched_on``, which is null if ``view_date`` cannot be parsed."""
    return with_columns_no_pushdown(
        history, {"watched_on": parse_short_date(F.col("view_date"))}
    )
