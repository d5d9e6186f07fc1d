"""Queries for the population dimension and per-capita metrics on the published counts."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.columns import PANEL_KEY
from panelkit.jobs.population import load_population
from panelkit.operators import population
from panelkit.operators.rollups import aggregate_by_census_area
from panelkit.operators.series import compute_rolling_weekly_cases
from panelkit.plans import sql_parts as sql
from panelkit.plans.inputs import census, stored_documents
from panelkit.sinks.csv_files import write_csv
from panelkit.storage.scratch import create_temp_dir


def population_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state-level census rows, excluding national totals. Names are not deduplicated."""
    return population.select_census_states(census(spark, data_dir))


POPULATION_DIMENSION_SQL = """
SELECT area_name, state_code, region_code, division_code, popestimate2019 AS population,
    popest18plus2019 AS adult_population, pcnt_popest18plus AS adult_percent
FROM census_population WHERE sumlev = '040'
"""


def population_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the census CSV into a dimension table deduplicated by area name and return the table."""
    temp_dir = create_temp_dir(spark, "population")
    write_csv(census(spark, data_dir), f"{temp_dir}/census")
    return load_population(spark, f"{temp_dir}/census", f"{temp_dir}/dimension")


POPULATION_LOAD_JOB_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY area_name) AS source_rows
FROM ({POPULATION_DIMENSION_SQL})
QUALIFY row_number() OVER (
    PARTITION BY area_name ORDER BY population DESC NULLS LAST, state_code) = 1
"""


def population_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored case counts with state population and cases as a percentage of it."""
    cases_df = stored_documents(spark, data_dir).select(*PANEL_KEY, "total_confirmed")
    populations_df = population.get_state_populations(census(spark, data_dir))
    return population.with_population_share(
        population.with_population(cases_df, populations_df)
    )


POPULATION_ENRICH_SQL = f"""
WITH {sql.POPULATIONS_CTE}
SELECT state, country, record_date, total_confirmed, population,
    100 * (total_confirmed / nullif(population, 0)) AS population_percent,
    {sql.percent_label_sql("population_percent")} AS percent_label
FROM stored_documents LEFT JOIN populations USING (state)
"""


def rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's rolling 7-day new cases, daily average and rate per 100,000 residents."""
    populations_df = population.get_state_populations(census(spark, data_dir))
    return compute_rolling_weekly_cases(
        stored_documents(spark, data_dir), populations_df
    )


ROLLING_INCIDENCE_SQL = f"""
WITH {sql.POPULATIONS_CTE}
SELECT state, country, record_date, count(*) OVER week AS days_present,
    (sum(new_confirmed) OVER week)::BIGINT AS week_cases, week_cases / 7 AS daily_average,
    if(population > 0, 100000 * week_cases / population, NULL) AS per_100k
FROM stored_documents LEFT JOIN populations USING (state)
WINDOW week AS (PARTITION BY state, country ORDER BY record_date RANGE INTERVAL 6 DAY PRECEDING)
"""


def census_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cases, deaths and percent of population by date to census divisions and regions."""
    return aggregate_by_census_area(
        stored_documents(spark, data_dir), census(spark, data_dir)
    )


CENSUS_REGION_ROLLUP_SQL = f"""
SELECT if(grouping(division_code) = 1, 'region', 'division') AS geo_level, region_code,
    division_code, record_date, count(*) AS places, sum(total_confirmed)::BIGINT AS total_confirmed,
    sum(total_deaths)::BIGINT AS total_deaths, sum(population)::BIGINT AS population,
    100 * (sum(total_confirmed) / sum(population)) AS population_percent
FROM stored_documents JOIN ({POPULATION_LOAD_JOB_SQL}) ON area_name = state
WHERE population > 0 GROUP BY record_date, region_code, ROLLUP (division_code)
"""
