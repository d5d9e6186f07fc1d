"""Plans for summary time series, rankings, growth metrics and compact chart aggregates."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.columns import PANEL_KEY
from panelkit.models.doubling import compute_doubling_times
from panelkit.operators import estimates, rollups, series
from panelkit.plans import sql_parts as sql
from panelkit.plans.inputs import read_raw_reports, stored_documents
from panelkit.sinks.folders import save_table
from panelkit.storage.scratch import create_temp_dir

_HEADLINE_FIGURES = """
    total_confirmed - total_deaths - total_recovered AS active,
    if(total_confirmed > 0, 100 * total_deaths / total_confirmed, NULL) AS fatality_percent"""


def country_world_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily totals, increments, active cases and fatality rate by country and worldwide."""
    totals = rollups.rollup_country_and_world(stored_documents(spark, data_dir))
    return rollups.with_summary_metrics(totals)


COUNTRY_WORLD_ROLLUP_SQL = f"""
SELECT *, {_HEADLINE_FIGURES}
FROM (
    SELECT if(grouping(country) = 1, 'world', 'country') AS geo_level, country, record_date,
        count(*) AS places, sum(COLUMNS('^(total|new)_'))::BIGINT
    FROM stored_documents GROUP BY record_date, ROLLUP (country))
"""


def saved_dashboard_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the daily, weekly, monthly and to-date dashboard aggregates."""
    tiles = rollups.build_dashboard_tiles(stored_documents(spark, data_dir))
    return save_table(tiles, create_temp_dir(spark, "tiles"))


SAVED_DASHBOARD_AGGREGATES_SQL = f"""
WITH periods AS (
    SELECT *, unnest(['day', 'week', 'month', 'to_date']) AS period,
        unnest([record_date, record_date - dayofweek(record_date)::INT,
                date_trunc('month', record_date)::DATE, NULL]) AS period_start
    FROM ({COUNTRY_WORLD_ROLLUP_SQL})),
tiles AS (
    SELECT geo_level, country, period, period_start, max(record_date) AS as_of_date,
        count(*) AS report_dates, arg_max(COLUMNS('^(places|total_)'), record_date),
        sum(COLUMNS('^new_'))::BIGINT, max(new_confirmed) AS peak_new_confirmed
    FROM periods GROUP BY ALL)
SELECT geo_level, country, period, period_start, as_of_date, report_dates, places, {sql.COUNT_COLUMNS_SQL},
    peak_new_confirmed, {_HEADLINE_FIGURES}
FROM tiles
"""


def daily_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 locations by new cases per date, with their share of the daily increase."""
    return rollups.rank_top_places(stored_documents(spark, data_dir))


DAILY_TOP_PLACES_SQL = """
SELECT record_date,
    row_number() OVER (PARTITION BY record_date ORDER BY new_confirmed DESC, country, state)::INT
        AS place_rank,
    state, country, new_confirmed, total_confirmed,
    100 * new_confirmed::BIGINT / sum(new_confirmed) OVER (PARTITION BY record_date)
        AS share_percent
FROM stored_documents WHERE new_confirmed > 0 QUALIFY place_rank <= 25
"""


def threshold_aligned_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align country curves by days since the 100th case so that they can be overlaid."""
    return rollups.align_outbreak_curves(stored_documents(spark, data_dir))


THRESHOLD_ALIGNED_CURVES_SQL = """
WITH days AS (
    SELECT country, record_date, sum(total_confirmed)::BIGINT AS total_confirmed,
        sum(total_deaths)::BIGINT AS total_deaths
    FROM stored_documents GROUP BY ALL),
starts AS (
    SELECT country, min(record_date) AS start_date, arg_min(total_confirmed, record_date) AS base
    FROM days WHERE total_confirmed >= 100 GROUP BY ALL)
SELECT country, (record_date - start_date)::INT AS day_no, record_date, total_confirmed,
    total_deaths, total_confirmed / base AS growth_multiple
FROM days JOIN starts USING (country) WHERE record_date >= start_date
"""


def doubling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each location and date, compute days since the total was last at most half as large."""
    return compute_doubling_times(stored_documents(spark, data_dir))


DOUBLING_TIMES_SQL = """
WITH used AS (FROM stored_documents WHERE total_confirmed > 0)
SELECT d.state, d.country, d.record_date, d.total_confirmed, max(h.record_date) AS half_date,
    arg_max(h.total_confirmed, h.record_date) AS half_total,
    (d.record_date - half_date)::INT AS doubling_days
FROM used d LEFT JOIN used h
    ON h.state = d.state AND h.country = d.country AND h.record_date < d.record_date
    AND 2 * h.total_confirmed::BIGINT <= d.total_confirmed
GROUP BY d.state, d.country, d.record_date, d.total_confirmed
"""


def reproduction_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reproduction number per location and date over a trailing seven-day window."""
    return series.estimate_reproduction_number(stored_documents(spark, data_dir))


REPRODUCTION_NUMBERS_SQL = f"""
WITH levels AS (
    SELECT *, greatest(max(total_confirmed) OVER place, 0) AS level FROM stored_documents
    WINDOW place AS (PARTITION BY state, country ORDER BY record_date)),
rises AS (
    SELECT state, country, record_date AS reported, level - lag(level, 1, 0) OVER place AS cases
    FROM levels WINDOW place AS (PARTITION BY state, country ORDER BY record_date)),
effects AS (
    SELECT *, unnest(range(10))::INT AS delay, unnest({[0, *series.INFECTIVITY]}) AS weight
    FROM rises)
SELECT state, country, record_date, sum(if(delay = 0, cases, 0))::BIGINT AS week_cases,
    sum(cases::BIGINT * weight) / 25 AS week_pressure,
    week_cases / week_pressure AS reproduction_number
FROM stored_documents JOIN effects USING (state, country)
WHERE reported + delay BETWEEN record_date - 6 AND record_date
GROUP BY state, country, record_date HAVING week_pressure > 0
"""


def increment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier increments (backlog spikes, sudden drops) in a centered 15-day window."""
    return series.detect_anomalies(stored_documents(spark, data_dir))


INCREMENT_ANOMALIES_SQL = """
WITH around AS (
    SELECT state, country, record_date, new_confirmed, list(new_confirmed::DOUBLE) OVER (
        PARTITION BY state, country ORDER BY record_date
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING) AS nearby
    FROM stored_documents),
centred AS (SELECT *, list_median(nearby) AS median_new FROM around WHERE len(nearby) >= 7)
SELECT * EXCLUDE (nearby),
    list_median(list_transform(nearby, lambda n: abs(n - median_new))) AS median_deviation,
    (new_confirmed - median_new) / (median_deviation + 1) AS score
FROM centred WHERE abs(score) > 6
"""


def approx_reporting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save location sketches per country and week, then estimate distinct counts at every grain."""
    sketches = estimates.build_place_sketches(read_raw_reports(spark, data_dir))
    return estimates.estimate_distinct_places(
        save_table(sketches, create_temp_dir(spark, "sketches"))
    )


def approx_increment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the increments across locations on each date, for scaling charts."""
    return estimates.estimate_increment_quantiles(stored_documents(spark, data_dir))


def stratified_series_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Sample the full time series of 5% of states, stratified by country, for use in a notebook."""
    count_columns = ("total_confirmed", "new_confirmed", "total_deaths", "new_deaths")
    documents = stored_documents(spark, data_dir).select(*PANEL_KEY, *count_columns)
    return estimates.sample_series(documents, seed=seed)
