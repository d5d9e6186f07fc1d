"""Raw location parsing. The state field contains a name, a code, or ``county, state``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for an unknown location part, and the suffix feeds add for cruise ship passengers.
NOT_AVAILABLE = "None Available"
CRUISE_SHIP_SUFFIX = " (From Diamond Princess)"

_SEPARATOR = ", "


def is_compound(province_state: Column) -> Column:
    """Check whether the state field also includes a town or county."""
    return province_state.contains(",")


def extract_state(province_state: Column) -> Column:
    """``WA`` for both ``WA`` and ``King County, WA``; null if no comma has a space after it."""
    first_two_parts = F.substring_index(province_state, _SEPARATOR, 2)
    return F.when(~is_compound(province_state), province_state).when(
        province_state.contains(_SEPARATOR),
        F.substring_index(first_two_parts, _SEPARATOR, -1),
    )


def extract_county(province_state: Column) -> Column:
    """``King`` for ``King County, WA``; the stand-in if the cell names no county."""
    name = F.replace(F.substring_index(province_state, _SEPARATOR, 1), F.lit("County"))
    trimmed = F.regexp_replace(name, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.when(is_compound(province_state), trimmed).otherwise(NOT_AVAILABLE)


def is_missing_country(province_state: Column, country_region: Column) -> Column:
    """Check whether the state is present but the country is null."""
    return province_state.isNotNull() & country_region.isNull()


def is_malformed_compound(province_state: Column) -> Column:
    """Check whether the value has a comma but no parseable state, like ``Town,AB``. Never null."""
    is_missing_state = F.coalesce(extract_state(province_state), F.lit("")) == ""
    return province_state.isNotNull() & is_compound(province_state) & is_missing_state


def uk_country_and_state(country_region: Column) -> tuple[Column, Column]:
    """Derive the country and state from the country field. Only ``UK`` yields a state."""
    is_uk = country_region == "UK"
    return (
        F.when(is_uk, "United Kingdom").otherwise(country_region),
        F.when(is_uk, "UK").otherwise(""),
    )


def comma_part(text: Column, index: int) -> Column:
    """Split on commas and return the untrimmed part at zero-based ``index``, or null if absent."""
    return F.get(F.split(text, ","), index)


def remove_cruise_ship_suffix(text: Column) -> Column:
    """Remove every occurrence of the cruise ship suffix."""
    return F.replace(text, F.lit(CRUISE_SHIP_SUFFIX))


def loose_state(province_state: Column) -> Column:
    """Extract the state without validation, for exploratory use.

    Uses the second comma-separated part, falling back to the whole value.
    """
    return F.coalesce(
        remove_cruise_ship_suffix(comma_part(province_state, 1)), province_state
    )
