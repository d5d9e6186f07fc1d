"""Numeric parsing, ratios and formatting.

Spark's casts are too lenient for feed validation (they accept ``NaN``, ``12d`` and padding), so
each parser defines the format it accepts and returns null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.text import is_blank, matches

INTEGER = r"[+-]?\d+"
PLAIN_DECIMAL = r"[+-]?\d+(?:\.\d+)?"
NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def parse_int(text: Column) -> Column:
    """Parse a signed 32-bit integer."""
    return F.when(matches(text, INTEGER), text.try_cast("int"))


def parse_plain_decimal(text: Column) -> Column:
    """Parse a signed number with an optional fractional part as a double."""
    return F.when(matches(text, PLAIN_DECIMAL), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a finite number such as ``-3``, ``.5``, ``12.`` or ``1.2e1``."""
    return F.when(matches(text, NUMBER), _parse_finite_double(text))


def parse_feed_count(text: Column) -> Column:
    """Parse a count like the dashboard: trim it; return 0 if null or blank, and null if invalid."""
    return F.when(text.isNull() | is_blank(text), 0.0).otherwise(
        parse_number(F.trim(text))
    )


def parse_leading_number(text: Column) -> Column:
    """Parse the numeric prefix, e.g. 12.5 for ``12.5N``; return 0 if there is none."""
    return F.coalesce(
        _parse_finite_double(F.regexp_substr(text, F.lit(rf"\A *{NUMBER}"))), F.lit(0.0)
    )


def sum_or_zero(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for a group with no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def percent_of(part: Column, total: Column) -> Column:
    """Return ``100 * (part / total)``, or null if the total is 0."""
    return 100 * F.try_divide(part, total)


def rate_per(part: Column, total: Column, scale: float) -> Column:
    """Return ``scale * part / total``, or null if the total is not positive."""
    return F.when(total > 0, float(scale) * part / total)


def format_fixed(number: Column, digits: int = 2, suffix: str = "") -> Column:
    """Format as fixed-point without digit grouping. Ties round away from zero; zero is unsigned."""
    formatted = F.format_string(f"%.{digits}f", F.round(number.cast("double"), digits))
    return F.when(number.isNotNull(), F.concat(formatted, F.lit(suffix)))


def percent_label(percent: Column) -> Column:
    """Format a percentage for the dashboard, e.g. ``0.01250%``."""
    return format_fixed(percent, digits=5, suffix="%")


def _parse_finite_double(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)
