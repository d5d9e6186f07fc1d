"""Queries that fit models to the stored documents."""

import logging

from pyspark.sql import DataFrame, SparkSession

from panelkit.models.death_lag import estimate_death_lags
from panelkit.models.forecast import forecast_errors, forecast_week
from panelkit.models.growth import fit_growth
from panelkit.models.monotone import repair_totals
from panelkit.models.shapes import cluster_shapes
from panelkit.models.waves import fit_waves
from panelkit.plans.inputs import stored_documents

log = logging.getLogger(__name__)


def growth_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each location's daily growth factor over the last two weeks to find the fastest growing."""
    return fit_growth(stored_documents(spark, data_dir))


GROWTH_TREND_FIT_SQL = """
WITH aged AS (SELECT *, record_date - max(record_date) OVER () AS day FROM stored_documents)
SELECT state, country, count(*) AS days_used,
    exp(regr_slope(ln(total_confirmed), day)) AS daily_factor,
    exp(regr_intercept(ln(total_confirmed), day)) AS fitted_total
FROM aged WHERE day >= -13 AND total_confirmed > 0 GROUP BY ALL HAVING days_used >= 5
"""


def death_lag_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's case-to-death lag in days and its deaths per case at that lag."""
    return estimate_death_lags(stored_documents(spark, data_dir))


DEATH_LAG_ESTIMATE_SQL = """
WITH days AS (
    SELECT country, record_date, sum(new_confirmed) AS cases, sum(new_deaths) AS deaths
    FROM stored_documents
    WHERE new_confirmed >= 0 AND new_deaths >= 0 AND total_confirmed > new_confirmed GROUP BY ALL),
lags AS (
    SELECT country, (d.record_date - c.record_date)::INT AS lag_days, count(*) AS pairs,
        corr(d.deaths, c.cases) AS correlation, sum(d.deaths) / sum(c.cases) AS deaths_per_case
    FROM days d JOIN days c USING (country) WHERE lag_days BETWEEN 0 AND 21 GROUP BY ALL
    HAVING pairs >= 28 AND count(DISTINCT d.deaths) > 1 AND count(DISTINCT c.cases) > 1)
SELECT DISTINCT ON (country) * FROM lags
QUALIFY correlation >= max(correlation) OVER (PARTITION BY country) - 1e-9 ORDER BY lag_days
"""


def monotone_total_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimally adjust each location's cumulative totals so that they are non-decreasing."""
    return repair_totals(stored_documents(spark, data_dir))


def wave_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid to each location's totals to estimate final size, growth rate and inflection day."""
    return fit_waves(stored_documents(spark, data_dir))


def next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's last week from the preceding weeks and log the forecast error."""
    forecasts_df = forecast_week(stored_documents(spark, data_dir))
    error_metrics = forecast_errors(forecasts_df)
    log.info(
        "forecast for %d places: model error %s, baseline error %s", *error_metrics
    )
    return forecasts_df


def curve_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into five clusters by outbreak curve shape, ordered from earliest to latest."""
    return cluster_shapes(stored_documents(spark, data_dir))
