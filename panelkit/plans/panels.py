"""Queries for the panel of totals and daily deltas, its variants and its intermediate stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.columns import DATE, MEASURES, PANEL_KEY, LOCATION_KEY
from panelkit.operators import panel
from panelkit.operators.axis import date_axis, densify_over_axis
from panelkit.plans import sql_parts as sql
from panelkit.plans.inputs import read_clean_reports, read_report_totals
from panelkit.storage.scratch import materialize

COUNTY_KEYS = ("county", *LOCATION_KEY)


def daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and new cases, deaths and recoveries for each location and report date."""
    return panel.build_delta_panel(read_report_totals(spark, data_dir))


DAILY_DELTAS_SQL = f"WITH {sql.PANEL_CTES} FROM deltas"


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cumulative counts by location and date across counties, feeds and name variants."""
    return read_report_totals(spark, data_dir)


DAILY_TOTALS_SQL = f"WITH {sql.PANEL_CTES} FROM totals"


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct state and country pairs in the valid reports."""
    return read_clean_reports(spark, data_dir).select(*LOCATION_KEY).distinct()


DISTINCT_ENTITIES_SQL = (
    f"WITH {sql.CLEAN_CTES} SELECT DISTINCT state, country FROM clean"
)


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates in the valid reports."""
    return read_clean_reports(spark, data_dir).select(DATE).distinct()


DISTINCT_DATES_SQL = f"WITH {sql.CLEAN_CTES} SELECT DISTINCT record_date FROM clean"


def entity_date_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel keys as the cross product of locations and report dates."""
    return panel.build_place_date_grid(read_clean_reports(spark, data_dir))


ENTITY_DATE_GRID_SQL = f"WITH {sql.PANEL_CTES} FROM grid"


def grid_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the location-date grid to the reported totals, leaving missing counts null."""
    totals_df = materialize(
        read_report_totals(spark, data_dir).select(*PANEL_KEY, *MEASURES)
    )
    return densify_over_axis(totals_df, date_axis(totals_df)).drop("reported")


GRID_LEFT_JOIN_SQL = f"""
WITH {sql.PANEL_CTES}
SELECT * EXCLUDE (report_rows) FROM grid LEFT JOIN totals USING (state, country, record_date)
"""


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every location and report date, with gaps zero-filled and flagged."""
    return panel.densify(read_report_totals(spark, data_dir))


DENSE_PANEL_SQL = f"WITH {sql.PANEL_CTES} FROM dense"


def fill_gap_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the zero-filled rows added by densification."""
    return dense_panel(spark, data_dir).filter(~F.col("reported")).drop("reported")


FILL_GAP_ZEROS_SQL = (
    f"WITH {sql.PANEL_CTES} SELECT * EXCLUDE (reported) FROM dense WHERE NOT reported"
)


def previous_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense panel with the lagged totals used to compute deltas."""
    return panel.densify_with_previous(read_report_totals(spark, data_dir)).drop(
        "reported"
    )


PREVIOUS_TOTALS_SQL = f"""
WITH {sql.PANEL_CTES}
SELECT * EXCLUDE (reported), lag(confirmed, 1, 0) OVER w AS previous_confirmed,
    lag(deaths, 1, 0) OVER w AS previous_deaths, lag(recovered, 1, 0) OVER w AS previous_recovered
FROM dense WINDOW w AS (PARTITION BY state, country ORDER BY record_date)
"""


def narrow_counts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Downcast the daily totals to 32-bit integers, nulling and flagging values that overflow."""
    return panel.downcast_counts(
        read_report_totals(spark, data_dir).drop("report_rows"), strict=strict
    )


NARROW_COUNTS_SQL = f"""
WITH {sql.PANEL_CTES}
SELECT state, country, record_date, try_cast(confirmed AS INT) AS confirmed,
    try_cast(deaths AS INT) AS deaths, try_cast(recovered AS INT) AS recovered,
    greatest(confirmed, deaths, recovered) > 2147483647
        OR least(confirmed, deaths, recovered) < -2147483648 AS overflow
FROM totals
"""


def county_daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delta panel at county grain. County counts sum to the state-level counts."""
    totals_df = panel.aggregate_daily_totals(
        read_clean_reports(spark, data_dir), COUNTY_KEYS
    )
    return panel.build_delta_panel(totals_df, COUNTY_KEYS)


COUNTY_DAILY_DELTAS_SQL = f"""
WITH {sql.build_panel_ctes("daily_reports", "county, state, country")} FROM deltas
"""


def carry_forward_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a calendar-day panel for charting, forward-filling totals on days with no report."""
    return panel.forward_fill_totals(read_report_totals(spark, data_dir))


CARRY_FORWARD_DELTAS_SQL = f"""
WITH {sql.PANEL_CTES},
calendar AS (
    SELECT state, country, unnest(generate_series(
        min(record_date), (SELECT max(record_date) FROM totals), INTERVAL 1 DAY))::DATE AS day
    FROM totals GROUP BY state, country)
SELECT c.state, c.country, day AS record_date, t.record_date AS as_of_date,
    confirmed AS total_confirmed, confirmed - lag(confirmed, 1, 0) OVER w AS new_confirmed,
    deaths AS total_deaths, deaths - lag(deaths, 1, 0) OVER w AS new_deaths,
    recovered AS total_recovered, recovered - lag(recovered, 1, 0) OVER w AS new_recovered
FROM calendar c
ASOF JOIN totals t ON c.state = t.state AND c.country = t.country AND day >= t.record_date
WINDOW w AS (PARTITION BY c.state, c.country ORDER BY day)
"""


def latest_place_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest totals, active cases and report staleness in days."""
    return panel.get_latest_totals(read_report_totals(spark, data_dir))


LATEST_PLACE_REPORTS_SQL = f"""
WITH {sql.PANEL_CTES}
SELECT state, country, min(record_date) OVER place AS first_date, record_date AS last_date,
    count(*) OVER place AS report_dates, confirmed, deaths, recovered,
    confirmed - deaths - recovered AS active,
    (max(record_date) OVER () - record_date)::INT AS days_behind
FROM totals WINDOW place AS (PARTITION BY state, country)
QUALIFY record_date = max(record_date) OVER place
"""
