"""Parsing for the three timestamp formats that feeds use for a row's last update.

The wall-clock time is treated as UTC and any offset is ignored. The patterns validate the format
and the time-of-day range; a cast to ``timestamp_ntz`` then rejects invalid calendar dates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.dates import YEAR
from panelkit.functions.text import matches

# H:m, and the ISO 8601 time with optional seconds, fraction and offset.
_LENIENT_TIME = r"(?:[01]\d|2[0-3]|\d):[0-5]?\d"
_ISO_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)?"

# M/d/yy H:m, M/d/yyyy H:m and yyyy-MM-ddTHH:mm.
_SHORT_YEAR = rf"(\d\d?)/(\d\d?)/(\d\d) ({_LENIENT_TIME})"
_LONG_YEAR = rf"(\d\d?)/(\d\d?)/({YEAR}) ({_LENIENT_TIME})"
_ISO = rf"\A{YEAR}-\d\d-\d\dT{_ISO_TIME}(?={_OFFSET}\z)"

# Fast path: common formats with a day of 1-28 are valid in every month, so they need no parsing.
_KNOWN_VALID_TIMESTAMP = (
    rf"20\d\d-(?:0[1-9]|1[0-2])-(?:1\d|2[0-8]|0[1-9])T{_ISO_TIME}{_OFFSET}"
    rf"|(?:[1-9]|1[0-2])/(?:1\d|2[0-8]|[1-9])/(?:\d\d|20\d\d) {_LENIENT_TIME}"
)


def parse_update_time(text: Column) -> Column:
    """Parse the time as ``timestamp_ntz``; return null if missing, malformed or out of range."""
    normalized = (
        F.when(~text.contains("/"), F.regexp_substr(text, F.lit(_ISO)))
        .when(
            matches(text, _SHORT_YEAR),
            F.regexp_replace(text, _SHORT_YEAR, "20$3-$1-$2 $4"),
        )
        .when(
            matches(text, _LONG_YEAR), F.regexp_replace(text, _LONG_YEAR, "$3-$1-$2 $4")
        )
    )
    return normalized.try_cast("timestamp_ntz")


def is_bad_update_time(text: Column) -> Column:
    """Check whether the value is an invalid timestamp. Nulls are not considered invalid."""
    return (
        text.isNotNull()
        & ~matches(text, _KNOWN_VALID_TIMESTAMP)
        & parse_update_time(text).isNull()
    )


def update_time_format(text: Column) -> Column:
    """Classify the format as ``short_year``, ``long_year``, ``iso``, ``missing`` or ``invalid``."""
    return (
        F.when(text.isNull(), "missing")
        .when(is_bad_update_time(text), "invalid")
        .when(~text.contains("/"), "iso")
        .when(matches(text, _SHORT_YEAR), "short_year")
        .otherwise("long_year")
    )


def update_time_or_default(text: Column, as_of: datetime | None = None) -> Column:
    """Parse the time, using ``as_of`` (default: the current UTC time) when the input is null."""
    if as_of is None:
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        default = F.timestamp_add(
            "MICROSECOND", F.unix_micros(F.current_timestamp()), epoch
        )
    else:
        default = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    return F.when(text.isNull(), default).otherwise(parse_update_time(text))
