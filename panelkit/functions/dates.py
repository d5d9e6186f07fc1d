"""Strict date parsing and date truncation, independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.columns import DATE

from panelkit.functions.text import matches

YEAR = r"(?!0000)\d{4}"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; return null for other formats and invalid dates."""
    return F.when(matches(text, rf"{YEAR}-\d\d-\d\d"), text.try_cast("date"))


def format_iso_date(date: Column) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return date.cast("string")


def month_start(date: Column) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def week_start(date: Column) -> Column:
    """Return the Sunday that starts the date's week. Spark's built-in weeks start on Monday."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def date_filter(dates: Collection[date | None], column: str = DATE) -> Column:
    """Build a filter on the given dates that supports predicate pushdown. None matches nulls."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, dates)))
    in_dates = F.expr(f"{column} IN ({literals})") if literals else F.lit(False)
    return in_dates | F.isnull(column) if None in dates else in_dates
