"""Alias lookup tables that map source spellings to canonical location names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Country spellings found in the public daily reports, sorted by canonical name.
COUNTRY_NAMES = {
    "Mainland China": "China",
    "Czechia": "Czech Republic",
    "Hong Kong SAR": "Hong Kong",
    "Iran (Islamic Republic of)": "Iran",
    "Republic of Ireland": "Ireland",
    "Macao SAR": "Macau",
    "Republic of Moldova": "Moldova",
    "occupied Palestinian territory": "Palestine",
    "Russian Federation": "Russia",
    "Korea, South": "South Korea",
    "Republic of Korea": "South Korea",
    "Taipei and environs": "Taiwan",
    "Taiwan*": "Taiwan",
    "UK": "United Kingdom",
    "US": "United States",
    "Viet Nam": "Vietnam",
}

# Postal abbreviations for the 50 US states, plus two aliases for the Diamond Princess cruise ship.
STATE_NAMES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
    "From Diamond Princess": "Diamond Princess",
    "Unassigned Location (From Diamond Princess)": "Diamond Princess",
}

_SCHEMA = pa.schema([("spelling", pa.string()), ("canonical_name", pa.string())])


@dataclass(frozen=True)
class Aliases:
    """Country and state lookup tables, each mapping a unique ``spelling`` to ``canonical_name``."""

    countries: DataFrame
    states: DataFrame

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        countries: Mapping[str, str] = COUNTRY_NAMES,
        states: Mapping[str, str] = STATE_NAMES,
    ) -> Aliases:
        """Build the lookup tables from the given mappings, defaulting to the built-in ones."""
        return cls(_table(spark, countries), _table(spark, states))


def _table(spark: SparkSession, mapping: Mapping[str, str]) -> DataFrame:
    # Arrow input becomes a local relation, whose size the planner knows.
    return spark.createDataFrame(
        pa.table([list(mapping), list(mapping.values())], schema=_SCHEMA)
    )
