"""Cleansing of raw reports: add dates, normalize locations and tag invalid rows with a reject reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.columns import (
    DATE,
    MEASURES,
    COORDINATE_COLUMNS,
    RAW_LOCATION_COLUMNS,
    REJECT_COLUMNS,
)
from panelkit.functions import places
from panelkit.functions.paths import file_date
from panelkit.functions.update_times import is_bad_update_time
from panelkit.operators.rows import with_pushdown_barrier
from panelkit.sources.aliases import Aliases

MISSING_COORDINATE = -1.0


def with_file_date(reports: DataFrame) -> DataFrame:
    """Add the date parsed from the file name in ``file_path``, unless the reader already added it."""
    if DATE in reports.columns:
        return reports
    return with_pushdown_barrier(reports, DATE, file_date(F.col("file_path")))


def with_reject_reason(reports: DataFrame) -> DataFrame:
    """Add the date and ``reason``: the first failed validation check, or null for a valid row.

    Input that already has a ``reason`` column is returned unchanged.
    """
    if "reason" in reports.columns:
        return reports
    state, country = map(F.col, RAW_LOCATION_COLUMNS)
    reason = (
        F.when(F.col(DATE).isNull(), "no_file_date")
        .when(places.is_missing_country(state, country), "state_without_country")
        .when(places.is_malformed_compound(state), "bad_compound_place")
        .when(is_bad_update_time(F.col("last_update")), "bad_update_time")
    )
    return with_file_date(reports).withColumn("reason", reason)


def with_canonical_name(
    df: DataFrame, name: str, raw_value: Column, aliases: DataFrame
) -> DataFrame:
    """Add column ``name`` with the canonical name for ``raw_value``, falling back to the raw value.

    The lookup is an exact match and is not recursive. The join has no hint: Spark broadcasts the
    alias table when its known size allows it.
    """
    lookup = aliases.selectExpr("spelling AS _spelling", "canonical_name AS _canonical")
    joined = df.withColumn(name, raw_value).join(
        lookup, F.col(name) == F.col("_spelling"), "left"
    )
    return joined.withColumn(name, F.coalesce("_canonical", name)).drop(*lookup.columns)


def with_location(reports: DataFrame, aliases: Aliases) -> DataFrame:
    """Add ``country``, ``state`` and ``county``. Their values are undefined for an invalid raw location.

    Country-level reports use the country as their state. ``UK`` is the exception: it remains
    a separate series from ``United Kingdom``.
    """
    state, country = map(F.col, RAW_LOCATION_COLUMNS)
    df = with_canonical_name(reports, "country", country, aliases.countries)
    df = with_canonical_name(df, "state", places.extract_state(state), aliases.states)
    unknown = F.lit(places.NOT_AVAILABLE)
    return df.withColumns(
        {
            "country": F.coalesce("country", unknown),
            "state": F.coalesce(
                "state", F.when(country == "UK", "UK"), "country", unknown
            ),
            "county": places.extract_county(state),
        }
    )


def resolve_raw_locations(reports: DataFrame, aliases: Aliases) -> DataFrame:
    """Return each distinct raw location with its canonical location (null if unresolved) and row count."""
    state, country = map(F.col, RAW_LOCATION_COLUMNS)
    raw_locations = reports.groupBy(*RAW_LOCATION_COLUMNS).agg(
        F.count("*").alias("report_rows")
    )
    is_resolved = ~(
        places.is_missing_country(state, country) | places.is_malformed_compound(state)
    )
    return with_location(raw_locations, aliases).select(
        *RAW_LOCATION_COLUMNS,
        *[
            F.when(is_resolved, F.col(name)).alias(name)
            for name in ("country", "state", "county")
        ],
        is_resolved.alias("resolved"),
        "report_rows",
    )


def fill_missing_counts(
    df: DataFrame, count_columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Fill missing counts with 0."""
    return df.fillna(0, list(count_columns))


def fill_missing_coordinates(reports: DataFrame) -> DataFrame:
    """Fill null coordinates with -1.0. The ``defaulted`` flag distinguishes them from a real -1.0."""
    is_missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    # Avoid fillna, which would also replace NaN.
    filled = {
        name: F.coalesce(name, F.lit(MISSING_COORDINATE)) for name in COORDINATE_COLUMNS
    }
    return reports.withColumns({**filled, "defaulted": is_missing})


def rejected(reports: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and reject ``reason``."""
    return (
        with_reject_reason(reports)
        .filter(F.isnotnull("reason"))
        .select(*REJECT_COLUMNS)
    )


def clean_report_rows(
    reports: DataFrame, aliases: Aliases, *, strict: bool = True
) -> DataFrame:
    """Return the valid rows with date and location columns added and null counts filled.

    The first invalid row fails the query with its file path and reject reason. With ``strict=False``,
    invalid rows are filtered out instead; use `rejected` to retrieve them.
    """
    is_valid = F.col("reason").isNull()
    if strict:
        # Assert inside the filter so that column pruning cannot remove the check.
        message = F.format_string("bad report row in %s: %s", "file_path", "reason")
        is_valid = F.assert_true(is_valid, message).isNull()
    valid_reports = with_reject_reason(reports).filter(is_valid).drop("reason")
    return fill_missing_counts(with_location(valid_reports, aliases))
