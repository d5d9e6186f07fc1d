"""Queries that build and parse the dashboard feed and compute its tables and filters."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.columns import DATE
from panelkit.functions import numbers
from panelkit.functions.dates import format_iso_date, parse_iso_date
from panelkit.jobs.feed import build_feed, read_built_feed, write_feed
from panelkit.operators import dashboard
from panelkit.operators.dashboard import FilterSelection
from panelkit.operators.population import with_population_share
from panelkit.plans import sql_parts as sql
from panelkit.plans.inputs import census, read_feed_records, read_raw_reports
from panelkit.sources.csv_tables import read_feed
from panelkit.sources.warehouse import read_aliases, read_table
from panelkit.storage.scratch import create_temp_dir

# Saved dashboard filter selections.
WATCHED_COUNTRIES = ("Federated States of Velmara", "Ostravel", "Quenmark")
EARLY_MARCH = (date(2020, 3, 1), date(2020, 3, 14))
SAVED_SLICES = {
    "dates": FilterSelection(dates=EARLY_MARCH),
    "countries": FilterSelection(countries=WATCHED_COUNTRIES),
    "all_three": FilterSelection(
        EARLY_MARCH, WATCHED_COUNTRIES, states=("Roskeriwick", "")
    ),
}
LINKED_SELECTION = FilterSelection(
    (date(2020, 2, 1), date(2020, 3, 31)), WATCHED_COUNTRIES, except_states=("",)
)


def dashboard_feed_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard CSV from the reports and census data, and return it as typed records."""
    output_dir = create_temp_dir(spark, "feed")
    build_feed(
        read_raw_reports(spark, data_dir),
        read_aliases(spark, data_dir),
        census(spark, data_dir),
        f"{output_dir}/feed",
        quarantine=f"{output_dir}/quarantine",
        allow_empty=True,
    )
    return read_built_feed(spark, f"{output_dir}/feed")


DASHBOARD_FEED_BUILD_JOB_SQL = f"""
WITH {sql.PANEL_CTES}, {sql.POPULATIONS_CTE},
points AS (
    SELECT DISTINCT ON (state, country) state, country, latitude, longitude
    FROM clean WHERE {sql.VALID_COORDINATES} ORDER BY record_date DESC, latitude DESC, longitude DESC),
countries AS (
    SELECT country, sum(population)::BIGINT AS population
    FROM (SELECT DISTINCT state, country FROM totals) JOIN populations USING (state) GROUP BY ALL)
SELECT record_date AS report_date, country AS country_or_region, state AS province_or_state,
    latitude, longitude, new_confirmed AS daily_new_cases, total_confirmed AS running_total_cases,
    new_deaths AS daily_new_deaths, total_deaths AS running_total_deaths,
    population AS country_population_2018
FROM deltas LEFT JOIN points USING (state, country) LEFT JOIN countries USING (country)
"""


def dashboard_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw feed row into a typed record with its month start and week start (Sunday)."""
    return read_feed_records(spark, data_dir)


DASHBOARD_RECORDS_SQL = f"WITH {sql.RECORDS_CTE} FROM records"


def latest_top_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 latest records with their counts, ranked by total cases."""
    latest = dashboard.get_latest_records(read_feed_records(spark, data_dir))
    return latest.select("row_no", DATE, "country", "state", *dashboard.FEED_COUNTS)


_NEWEST_FIRST = """
    record_date DESC, total_cases DESC NULLS LAST, country, state, new_cases DESC NULLS LAST,
    new_deaths DESC NULLS LAST, total_deaths DESC NULLS LAST, population DESC NULLS LAST"""

LATEST_TOP_TABLE_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT row_number() OVER (ORDER BY total_cases DESC NULLS LAST, {_NEWEST_FIRST})::INT AS row_no,
    record_date, country, state, new_cases, total_cases, new_deaths, total_deaths, population
FROM (FROM dated ORDER BY {_NEWEST_FIRST} LIMIT 25) ORDER BY row_no
"""


def dashboard_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the feed through CSV and list the 25 latest records, highest total cases first."""
    feed_dir = create_temp_dir(spark, "page")
    write_feed(read_table(spark, data_dir, "dashboard_feed"), feed_dir)
    return dashboard.build_listing(dashboard.parse_feed(read_feed(spark, feed_dir)))


_PERCENT = "100 * (total_cases / nullif(population, 0))"

DASHBOARD_LISTING_JOB_SQL = f"""
SELECT row_no AS rowNo, record_date::VARCHAR AS Date, country AS countryOrRegion,
    state AS provinceOrState, new_cases AS newCases, total_cases AS totalCases,
    new_deaths AS newDeaths, total_deaths AS totalDeaths, population,
    {sql.percent_label_sql(_PERCENT)} AS percentOfPopulation
FROM ({LATEST_TOP_TABLE_SQL}) ORDER BY rowNo
"""


def dimension_slice(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, FilterSelection] = SAVED_SLICES,
) -> DataFrame:
    """Return the records matching each named selection of date, country and state filters."""
    slices = dashboard.slice_records(read_feed_records(spark, data_dir), selections)
    count_columns = ("new_cases", "total_cases", "new_deaths", "total_deaths")
    return slices.select("slice_name", DATE, "country", "state", *count_columns)


DIMENSION_SLICE_SQL = f"""
WITH {sql.RECORDS_CTE},
shown AS (
    SELECT record_date, country, state, new_cases, total_cases, new_deaths, total_deaths
    FROM records),
in_dates AS (FROM shown WHERE record_date BETWEEN DATE '2020-03-01' AND DATE '2020-03-14')
SELECT 'dates' AS slice_name, * FROM in_dates
UNION ALL
SELECT 'countries', * FROM shown WHERE country IN {WATCHED_COUNTRIES}
UNION ALL
SELECT 'all_three', * FROM in_dates
WHERE country IN {WATCHED_COUNTRIES} AND state IN ('Roskeriwick', '')
"""


def linked_filter_facets(
    spark: SparkSession, data_dir: str, selection: FilterSelection = LINKED_SELECTION
) -> DataFrame:
    """Compute facet totals by date, country and state, each cross-filtered by the other two."""
    return dashboard.compute_linked_facets(
        read_feed_records(spark, data_dir), selection
    )


LINKED_FILTER_FACETS_SQL = f"""
WITH {sql.RECORDS_CTE},
tested AS (
    SELECT *, record_date BETWEEN DATE '2020-02-01' AND DATE '2020-03-31' AS in_dates,
        country IN {WATCHED_COUNTRIES} AS in_countries, state <> '' AS in_states
    FROM dated),
facets(facet, facet_value, passes, cases, deaths) AS (
    SELECT 'date', record_date::VARCHAR, in_countries AND in_states, new_cases, new_deaths
    FROM tested
    UNION ALL
    SELECT 'country', country, in_dates AND in_states, new_cases, new_deaths FROM tested
    UNION ALL
    SELECT 'state', state, in_dates AND in_countries, new_cases, new_deaths FROM tested)
SELECT facet, facet_value, count(*) FILTER (passes) AS matching_rows,
    coalesce(sum(cases) FILTER (passes), 0) AS new_cases,
    coalesce(sum(deaths) FILTER (passes), 0) AS new_deaths
FROM facets GROUP BY ALL
"""


def weekly_country_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new cases and deaths by country and Sunday-start week, with week-over-week change."""
    return dashboard.aggregate_weekly_by_country(read_feed_records(spark, data_dir))


_NEW_COUNTS = "coalesce(sum(new_cases), 0) AS new_cases, coalesce(sum(new_deaths), 0) AS new_deaths"

WEEKLY_COUNTRY_CASES_SQL = f"""
WITH {sql.RECORDS_CTE},
weeks AS (
    SELECT country, week_start, count(DISTINCT record_date) AS days_covered, {_NEW_COUNTS}
    FROM dated GROUP BY ALL)
SELECT w.*, p.new_cases AS previous_new_cases,
    if(p.new_cases > 0, 100 * (w.new_cases - p.new_cases) / p.new_cases, NULL) AS change_percent
FROM weeks w LEFT JOIN weeks p ON p.country = w.country AND p.week_start = w.week_start - 7
"""


def monthly_place_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize new cases, new deaths, the peak day and the closing total by location and month."""
    return dashboard.aggregate_monthly_by_place(read_feed_records(spark, data_dir))


MONTHLY_PLACE_SUMMARY_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT country, state, month_start, {_NEW_COUNTS}, max(new_cases) AS peak_new_cases,
    first(record_date ORDER BY new_cases DESC, record_date) FILTER (new_cases IS NOT NULL)
        AS peak_date,
    first(total_cases ORDER BY record_date DESC, total_cases DESC) FILTER (total_cases IS NOT NULL)
        AS closing_total_cases
FROM dated GROUP BY ALL
"""


def country_population_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their latest total cases as a percentage of population."""
    return dashboard.rank_countries(read_feed_records(spark, data_dir))


COUNTRY_POPULATION_RANKING_SQL = f"""
WITH {sql.RECORDS_CTE},
latest AS (
    SELECT country, state, max(population) AS population,
        first(total_cases ORDER BY record_date DESC, total_cases DESC) AS total_cases
    FROM dated WHERE total_cases IS NOT NULL GROUP BY ALL),
countries AS (
    SELECT country, count(*) AS places, sum(total_cases) AS total_cases,
        max(population) AS population
    FROM latest GROUP BY ALL)
SELECT *, if(population > 0, {_PERCENT}, NULL) AS population_percent,
    if(population > 0, rank() OVER (ORDER BY population_percent DESC NULLS LAST), NULL)::INT
        AS country_rank
FROM countries
"""


def iso_date_parse_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct feed date string (null if invalid) and format its display label."""
    feed = read_table(spark, data_dir, "dashboard_feed")
    date_counts = feed.groupBy("report_date").agg(F.count("*").alias("feed_rows"))
    parsed_date = parse_iso_date(F.col("report_date"))
    return date_counts.withColumns(
        {DATE: parsed_date, "date_label": format_iso_date(parsed_date)}
    )


ISO_DATE_PARSE_FORMAT_SQL = f"""
SELECT *, {sql.FEED_DATE} AS record_date, strftime(record_date, '%Y-%m-%d') AS date_label
FROM (SELECT report_date, count(*) AS feed_rows FROM dashboard_feed GROUP BY ALL)
"""


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new cases and deaths across the feed by calendar month."""
    return dashboard.aggregate_new_counts(
        read_feed_records(spark, data_dir), "month_start"
    )


MONTH_BUCKET_SQL = f"""
WITH {sql.RECORDS_CTE} SELECT month_start, count(*) AS feed_rows, {_NEW_COUNTS} FROM dated GROUP BY ALL
"""


def week_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new cases and deaths across the feed by Sunday-start week."""
    return dashboard.aggregate_new_counts(
        read_feed_records(spark, data_dir), "week_start"
    )


WEEK_BUCKET_SQL = f"""
WITH {sql.RECORDS_CTE} SELECT week_start, count(*) AS feed_rows, {_NEW_COUNTS} FROM dated GROUP BY ALL
"""


def percent_of_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's total cases as a percentage of its country's population."""
    shares = with_population_share(read_feed_records(spark, data_dir), "total_cases")
    metric_columns = ("total_cases", "population", "population_percent")
    return shares.select(DATE, "country", "state", *metric_columns)


PERCENT_OF_POPULATION_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT record_date, country, state, total_cases, population, {_PERCENT} AS population_percent
FROM records
"""


def format_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's total cases and population percentage for display on the dashboard."""
    shares = with_population_share(read_feed_records(spark, data_dir), "total_cases")
    cases_label = numbers.format_fixed(F.col("total_cases")).alias("cases_label")
    return shares.select(DATE, "country", "state", cases_label, "percent_label")


FORMAT_FIXED_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT record_date, country, state,
    round(total_cases::VARCHAR::DECIMAL(38, 18), 2)::VARCHAR AS cases_label,
    {sql.percent_label_sql(_PERCENT)} AS percent_label
FROM records
"""
