"""Best-effort cleansing for exploratory analysis. Does not trim whitespace or reject rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.numbers import parse_plain_decimal
from panelkit.functions.paths import file_stem
from panelkit.functions.places import (
    comma_part,
    is_compound,
    loose_state,
    remove_cruise_ship_suffix,
)
from panelkit.operators.cleanse import with_canonical_name

# Source columns to rename or drop for exploratory analysis.
SHORT_NAMES = {
    "Province/State": "State",
    "Country/Region": "Country",
    "Last Update": "LastUpdateTimestamp",
}
COORDINATE_NAMES = ("Latitude", "Longitude")
COUNT_NAMES = ("Confirmed", "Deaths", "Recovered")
TIDY_INPUT_COLUMNS = (*SHORT_NAMES, *COUNT_NAMES)


def with_file_stem(df: DataFrame) -> DataFrame:
    """Add the source file's stem as ``UpdatedDate``, without parsing it as a date."""
    return df.withColumn("UpdatedDate", file_stem(F.col("file_path")))


def shorten_columns(reports: DataFrame) -> DataFrame:
    """Rename the three text columns of the unioned reports and drop the coordinates."""
    return reports.withColumnsRenamed(SHORT_NAMES).drop(*COORDINATE_NAMES)


def tidy_reports(reports: DataFrame, country_aliases: DataFrame) -> DataFrame:
    """Parse counts, canonicalize ``Country`` and derive ``State``, defaulting to the country."""
    df = shorten_columns(with_file_stem(reports)).drop("file_path")
    df = with_canonical_name(df, "Country", F.col("Country"), country_aliases)
    counts = {name: parse_plain_decimal(F.col(name)) for name in COUNT_NAMES}
    return df.withColumns(
        {**counts, "State": F.coalesce(loose_state(F.col("State")), "Country")}
    )


def filter_missing_state(reports: DataFrame, country_aliases: DataFrame) -> DataFrame:
    """Return reports with a null state, adding the canonical ``country`` as a fallback."""
    missing_state = reports.filter(F.col("province_state").isNull())
    return with_canonical_name(
        missing_state, "country", F.col("country_region"), country_aliases
    )


def with_state_parts(reports: DataFrame) -> DataFrame:
    """Split ``province_state`` on commas into ``first_part`` and ``second_part``.

    Also add ``stripped_state``, the second part without its cruise ship suffix.
    """
    raw_state = F.col("province_state")
    first = comma_part(raw_state, 0)
    second = comma_part(raw_state, 1)
    df = reports.withColumns({"first_part": first, "second_part": second})
    return df.withColumn(
        "stripped_state", remove_cruise_ship_suffix(F.col("second_part"))
    )


def filter_compound_states(reports: DataFrame) -> DataFrame:
    """Return reports whose state value includes a town or county, with its parts added."""
    return with_state_parts(reports.filter(is_compound(F.col("province_state"))))
