"""Queries that validate and cleanse the raw reports, both end to end and one rule at a time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.columns import (
    DATE,
    MEASURES,
    LOCATION_KEY,
    COORDINATE_COLUMNS,
    RAW_LOCATION_COLUMNS,
)
from panelkit.functions import places, update_times
from panelkit.operators import cleanse, tidy
from panelkit.plans import sql_parts as sql
from panelkit.plans.inputs import read_clean_reports, read_raw_reports
from panelkit.sinks.quarantine import read_quarantine, write_quarantine
from panelkit.sources.warehouse import read_aliases, read_table
from panelkit.storage.scratch import create_temp_dir

# Default for missing update times. Fixed so that reruns are deterministic.
AS_OF = datetime(2020, 4, 10)


def cleanse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid report rows with their date, canonical location and non-null counts."""
    return read_clean_reports(spark, data_dir).select(DATE, *LOCATION_KEY, *MEASURES)


CLEANSE_REPORTS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT record_date, state, country, confirmed, deaths, recovered FROM clean
"""


def quarantine_bad_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that would fail a strict job and return them with their rejection reason."""
    quarantine_dir = create_temp_dir(spark, "quarantine")
    write_quarantine(
        cleanse.rejected(read_raw_reports(spark, data_dir)), quarantine_dir
    )
    return read_quarantine(spark, quarantine_dir)


QUARANTINE_BAD_REPORTS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT file_path, {sql.REPORT_CELLS}, reason FROM screened WHERE reason IS NOT NULL
"""


def resolve_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw location to a country, state and county, for checking the alias mappings."""
    return cleanse.resolve_raw_locations(
        read_raw_reports(spark, data_dir), read_aliases(spark, data_dir)
    )


RESOLVE_LOCATION_SQL = f"""
WITH {sql.CLEAN_CTES},
marked AS (
    SELECT *, province_state IS NULL OR (country_region IS NOT NULL
        AND NOT (contains(province_state, ',') AND state_part = '')) AS resolved
    FROM located)
SELECT province_state, country_region, if(resolved, country, NULL) AS country,
    if(resolved, state, NULL) AS state, if(resolved, county, NULL) AS county, resolved,
    count(*) AS report_rows
FROM marked GROUP BY ALL
"""


def normalize_update_times(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each row's update time in UTC (``as_of`` if missing) and its source format."""
    last_update = F.col("last_update")
    return read_raw_reports(spark, data_dir).select(
        "file_path",
        *RAW_LOCATION_COLUMNS,
        last_update,
        update_times.update_time_format(last_update).alias("time_format"),
        update_times.update_time_or_default(last_update, as_of).alias("updated_at"),
    )


NORMALIZE_UPDATE_TIMES_SQL = rf"""
WITH {sql.CLEAN_CTES}
SELECT file_path, province_state, country_region, last_update,
    CASE
        WHEN last_update IS NULL THEN 'missing'
        WHEN updated_at IS NULL THEN 'invalid'
        WHEN contains(last_update, 'T') THEN 'iso'
        WHEN regexp_matches(last_update, '/\d\d ') THEN 'short_year'
        ELSE 'long_year'
    END AS time_format,
    if(last_update IS NULL, TIMESTAMP '{AS_OF}', updated_at) AS updated_at
FROM screened
"""


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ``last_update`` string and parse each to a timestamp, or null if invalid."""
    update_counts = _count_reports_by(spark, data_dir, "last_update").dropna()
    return update_counts.withColumn(
        "updated_at", update_times.parse_update_time(F.col("last_update"))
    )


NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT last_update, count(*) AS report_rows, {sql.UPDATED_AT} AS updated_at
FROM daily_reports WHERE last_update IS NOT NULL GROUP BY ALL
"""


def default_timestamp(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return rows with a null update time, defaulting ``updated_at`` to ``as_of``."""
    last_update = F.col("last_update")
    updated_at = update_times.update_time_or_default(last_update, as_of).alias(
        "updated_at"
    )
    return (
        read_raw_reports(spark, data_dir)
        .filter(last_update.isNull())
        .select("file_path", *RAW_LOCATION_COLUMNS, updated_at)
    )


DEFAULT_TIMESTAMP_SQL = f"""
SELECT file_path, province_state, country_region, TIMESTAMP '{AS_OF}' AS updated_at
FROM daily_reports WHERE last_update IS NULL
"""


def default_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null counts in the raw reports with 0."""
    filled = cleanse.fill_missing_counts(read_raw_reports(spark, data_dir))
    return filled.select("file_path", *RAW_LOCATION_COLUMNS, *MEASURES)


DEFAULT_NULL_COUNTS_SQL = """
SELECT file_path, province_state, country_region, coalesce(confirmed, 0) AS confirmed,
    coalesce(deaths, 0) AS deaths, coalesce(recovered, 0) AS recovered
FROM daily_reports
"""


def default_null_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null coordinates in the raw reports with -1.0 and flag the affected rows."""
    filled = cleanse.fill_missing_coordinates(read_raw_reports(spark, data_dir))
    return filled.select(
        "file_path", *RAW_LOCATION_COLUMNS, *COORDINATE_COLUMNS, "defaulted"
    )


DEFAULT_NULL_COORDINATES_SQL = """
SELECT file_path, province_state, country_region, coalesce(latitude, -1.0) AS latitude,
    coalesce(longitude, -1.0) AS longitude, latitude IS NULL OR longitude IS NULL AS defaulted
FROM daily_reports
"""


def canonical_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw country value to its canonical name."""
    country_counts = _count_reports_by(spark, data_dir, "country_region")
    aliases = read_table(spark, data_dir, "country_aliases")
    return cleanse.with_canonical_name(
        country_counts, "country", F.col("country_region"), aliases
    )


CANONICAL_COUNTRY_SQL = """
SELECT country_region, count(*) AS report_rows, coalesce(canonical_name, country_region) AS country
FROM daily_reports LEFT JOIN country_aliases ON spelling = country_region GROUP BY ALL
"""


def expand_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand state values that exactly match a known abbreviation or cruise ship label."""
    state_counts = _count_reports_by(spark, data_dir, "province_state")
    aliases = read_table(spark, data_dir, "state_aliases")
    return cleanse.with_canonical_name(
        state_counts, "state", F.col("province_state"), aliases
    )


EXPAND_STATE_SQL = """
SELECT province_state, count(*) AS report_rows, coalesce(canonical_name, province_state) AS state
FROM daily_reports LEFT JOIN state_aliases ON spelling = province_state GROUP BY ALL
"""


def split_county_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each well-formed ``county, state`` value into a county and a canonical state name."""
    raw_state = F.col("province_state")
    state_counts = _count_reports_by(spark, data_dir, "province_state")
    state_counts = state_counts.filter(
        places.is_compound(raw_state) & ~places.is_malformed_compound(raw_state)
    )
    state_counts = state_counts.withColumn("county", places.extract_county(raw_state))
    aliases = read_table(spark, data_dir, "state_aliases")
    return cleanse.with_canonical_name(
        state_counts, "state", places.extract_state(raw_state), aliases
    )


SPLIT_COUNTY_STATE_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT province_state, count(*) AS report_rows, county, state
FROM located WHERE contains(province_state, ',') AND state_part <> '' GROUP BY ALL
"""


def uk_country_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive country and state from ``country_region`` alone; state is empty except for ``UK``."""
    country, state = places.uk_country_and_state(F.col("country_region"))
    return read_raw_reports(spark, data_dir).select(
        "file_path", "country_region", country.alias("country"), state.alias("state")
    )


UK_COUNTRY_PAIR_SQL = """
SELECT file_path, country_region,
    if(country_region = 'UK', 'United Kingdom', country_region) AS country,
    if(country_region = 'UK', 'UK', '') AS state
FROM daily_reports
"""


def missing_state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null state, adding the canonical country as a fallback."""
    aliases = read_table(spark, data_dir, "country_aliases")
    reports = tidy.filter_missing_state(read_raw_reports(spark, data_dir), aliases)
    return reports.select("file_path", "country_region", "country", "confirmed")


MISSING_STATE_ROWS_SQL = """
SELECT file_path, country_region, coalesce(canonical_name, country_region) AS country, confirmed
FROM daily_reports LEFT JOIN country_aliases ON spelling = country_region
WHERE province_state IS NULL
"""


def state_from_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the canonical country to each raw location and use it to fill null states."""
    location_counts = _count_reports_by(spark, data_dir, *RAW_LOCATION_COLUMNS)
    aliases = read_table(spark, data_dir, "country_aliases")
    df = cleanse.with_canonical_name(
        location_counts, "country", F.col("country_region"), aliases
    )
    return df.withColumn("state", F.coalesce("province_state", "country"))


STATE_FROM_COUNTRY_SQL = """
SELECT province_state, country_region, count(*) AS report_rows,
    coalesce(canonical_name, country_region) AS country,
    coalesce(province_state, canonical_name, country_region) AS state
FROM daily_reports LEFT JOIN country_aliases ON spelling = country_region GROUP BY ALL
"""


def compound_state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose state contains a comma, with its first two parts.

    ``stripped_state`` is the second part without its cruise ship suffix.
    """
    reports = tidy.filter_compound_states(read_raw_reports(spark, data_dir))
    return reports.select(
        "file_path",
        *RAW_LOCATION_COLUMNS,
        "first_part",
        "second_part",
        "stripped_state",
    )


COMPOUND_STATE_ROWS_SQL = """
SELECT file_path, province_state, country_region, split_part(province_state, ',', 1) AS first_part,
    split_part(province_state, ',', 2) AS second_part,
    replace(second_part, ' (From Diamond Princess)', '') AS stripped_state
FROM daily_reports WHERE contains(province_state, ',')
"""


def split_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct state value on commas without trimming; missing parts are null."""
    state_counts = _count_reports_by(spark, data_dir, "province_state")
    return tidy.with_state_parts(state_counts).drop("stripped_state")


SPLIT_TO_COLUMNS_SQL = """
SELECT province_state, count(*) AS report_rows, string_split(province_state, ',')[1] AS first_part,
    string_split(province_state, ',')[2] AS second_part
FROM daily_reports GROUP BY ALL
"""


def strip_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compound state values with a cruise ship suffix, before and after stripping it."""
    compound_states = tidy.filter_compound_states(
        _count_reports_by(spark, data_dir, "province_state")
    )
    return compound_states.filter(F.col("stripped_state") != F.col("second_part")).drop(
        "first_part"
    )


STRIP_ANNOTATION_SQL = f"""
SELECT province_state, count(*) AS report_rows, second_part, stripped_state
FROM ({COMPOUND_STATE_ROWS_SQL}) WHERE stripped_state <> second_part GROUP BY ALL
"""


def pick_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the state from each distinct raw value using the exploratory cleansing rules."""
    state_counts = _count_reports_by(spark, data_dir, "province_state")
    return state_counts.withColumn("state", places.loose_state(F.col("province_state")))


PICK_STATE_SQL = f"""
SELECT province_state, count(*) AS report_rows, {sql.LOOSE_STATE} AS state
FROM daily_reports GROUP BY ALL
"""


def _count_reports_by(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        read_raw_reports(spark, data_dir)
        .groupBy(*columns)
        .agg(F.count("*").alias("report_rows"))
    )
