"""Strict date parsing and date part extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indexed by Spark's ``weekday``, which returns 0 for Monday.
WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Two-digit years at or above the pivot map to 19xx and the rest to 20xx, as in POSIX.
_TWO_DIGIT_YEAR_PIVOT = "69"

_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. A plain cast would also accept ``2026``."""
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_short_date(text: Column) -> Column:
    """Parse a month/day/year date with a two-digit year, such as ``3/7/24``."""
    year = F.substring_index(text, "/", -1)
    century = F.when(year >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
    dash = F.lit("-")
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), dash)
    date = F.concat(century, year, dash, month_and_day).try_cast("date")
    return F.when(text.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"), date)


def parse_clock_hour(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as a ``timestamp_ntz`` truncated to the hour.

    A space is accepted in place of the ``T``.
    """
    hour = F.concat(F.substring(text, 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")
    return F.when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN}[T ]{_TIME_OF_DAY_PATTERN}\z"), hour
    )


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def weekday_name(weekday: Column) -> Column:
    """Return the abbreviated name for a weekday index, where 0 is Monday."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), weekday)


def is_weekend(date: Column) -> Column:
    """Return whether a date falls on a Saturday or Sunday."""
    return F.weekday(date).isin(5, 6)
