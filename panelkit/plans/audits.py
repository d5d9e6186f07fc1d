"""Data quality audits of the source files, the derived panel and the published outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.columns import MEASURES, COORDINATE_COLUMNS, REPORT_COLUMNS
from panelkit.operators import file_audits, panel_audits
from panelkit.operators.panel import densify_with_previous
from panelkit.operators.rows import top_n_rows
from panelkit.plans import sql_parts as sql
from panelkit.plans.inputs import (
    read_all_deliveries,
    read_clean_reports,
    read_feed_records,
    read_raw_reports,
    read_report_totals,
    stored_documents,
)
from panelkit.plans.murmur_sql import with_export_id
from panelkit.plans.panels import entity_date_grid

PREVIEW_ORDER = (
    "file_path",
    "country_region",
    "province_state",
    "last_update",
    *MEASURES,
    *COORDINATE_COLUMNS,
)


def preview_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the raw reports, sorting by all selected columns for deterministic output."""
    reports = read_raw_reports(spark, data_dir).select("file_path", *REPORT_COLUMNS)
    return top_n_rows(
        reports, [F.asc_nulls_last(name) for name in PREVIEW_ORDER], count
    )


PREVIEW_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY {" NULLS LAST, ".join(PREVIEW_ORDER)} NULLS LAST)::INT AS row_no,
    file_path, {sql.REPORT_CELLS}
FROM daily_reports ORDER BY row_no LIMIT 5
"""


def file_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, incomplete and duplicate rows in each delivered file."""
    return file_audits.profile_files(read_raw_reports(spark, data_dir))


FILE_QUALITY_PROFILE_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT file_path, record_date, count(*) AS report_rows, count(reason) AS rejected_rows,
    count(*) FILTER (province_state IS NULL) AS no_state_rows,
    count(*) FILTER (confirmed IS NULL OR deaths IS NULL OR recovered IS NULL) AS null_count_rows,
    count(*) FILTER (confirmed < 0 OR deaths < 0 OR recovered < 0) AS negative_count_rows,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_point_rows,
    count(*) - count(DISTINCT (received_at, {sql.REPORT_CELLS})) AS repeated_rows
FROM screened GROUP BY ALL
"""


def feed_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery counts and status (on time, late or missing) per feed and calendar day."""
    return file_audits.build_delivery_calendar(read_all_deliveries(spark, data_dir))


FEED_DELIVERY_CALENDAR_SQL = f"""
WITH sent AS (
    SELECT regexp_replace(file_path, '/?[^/]*$', '') AS feed, {sql.FILE_DATE} AS record_date,
        received_at
    FROM {sql.ALL_DELIVERIES} WHERE record_date IS NOT NULL),
calendar AS (
    SELECT feed, unnest((
        SELECT generate_series(min(record_date), max(record_date), INTERVAL 1 DAY) FROM sent
    ))::DATE AS record_date
    FROM (SELECT DISTINCT feed FROM sent))
SELECT feed, record_date, count(DISTINCT received_at) AS deliveries,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    CASE
        WHEN deliveries = 0 THEN 'missing'
        WHEN first_received_at < record_date + INTERVAL 2 DAY THEN 'on_time'
        ELSE 'late'
    END AS status
FROM calendar LEFT JOIN sent USING (feed, record_date) GROUP BY feed, record_date
"""


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate locations within each file and the resulting case overcount."""
    return file_audits.find_duplicate_places(read_raw_reports(spark, data_dir))


DUPLICATE_REPORT_AUDIT_SQL = """
SELECT file_path, province_state, country_region, count(*) AS copies,
    count(DISTINCT (last_update, confirmed, deaths, recovered)) AS versions,
    sum(coalesce(confirmed, 0))::BIGINT AS summed_confirmed,
    max(coalesce(confirmed, 0))::BIGINT AS greatest_confirmed,
    summed_confirmed - greatest_confirmed AS excess_confirmed
FROM daily_reports GROUP BY file_path, province_state, country_region HAVING copies > 1
"""


def stale_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports last updated before or after their record date, per country and date."""
    return file_audits.compute_update_lags(read_clean_reports(spark, data_dir))


STALE_UPDATE_AUDIT_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT country, record_date, count(*) AS report_rows,
    count(*) FILTER (lag_days IS NULL) AS unknown_rows,
    count(*) FILTER (lag_days > 0) AS stale_rows, count(*) FILTER (lag_days < 0) AS future_rows,
    max(lag_days)::INT AS max_lag_days,
    coalesce(sum(confirmed) FILTER (lag_days > 0), 0)::BIGINT AS stale_confirmed
FROM (SELECT *, record_date - updated_at::DATE AS lag_days FROM clean) GROUP BY ALL
"""


def negative_increment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative increments and attribute each to a missing report or a downward revision."""
    return panel_audits.find_negative_increments(
        densify_with_previous(read_report_totals(spark, data_dir))
    )


NEGATIVE_INCREMENT_AUDIT_SQL = f"""
WITH {sql.PANEL_CTES}
SELECT state, country, record_date, measure,
    lag(total, 1, 0) OVER (PARTITION BY state, country, measure ORDER BY record_date)
        AS previous_total,
    total AS current_total, total - previous_total AS delta,
    if(reported, 'revised_down', 'missing_report') AS cause
FROM (UNPIVOT dense ON confirmed, deaths, recovered INTO NAME measure VALUE total)
QUALIFY delta < 0
"""


def reporting_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's reporting gaps, with the totals before and after each gap."""
    return panel_audits.find_reporting_gaps(read_report_totals(spark, data_dir))


REPORTING_GAP_RUNS_SQL = f"""
WITH {sql.PANEL_CTES},
numbered AS (
    SELECT *,
        sum(reported::INT) OVER (PARTITION BY state, country ORDER BY record_date) AS report_no
    FROM dense),
runs AS (
    SELECT state, country, report_no, min(record_date) FILTER (NOT reported) AS gap_start,
        max(record_date) AS gap_end, count(*) - 1 AS missed_dates,
        max(confirmed) FILTER (reported) AS confirmed_before
    FROM numbered WHERE report_no > 0 GROUP BY ALL)
SELECT * EXCLUDE (report_no),
    lead(confirmed_before) OVER (PARTITION BY state, country ORDER BY report_no) AS confirmed_after
FROM runs QUALIFY missed_dates > 0
"""


def id_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with colliding 32-bit IDs, which would overwrite each other in the store."""
    return panel_audits.find_id_collisions(entity_date_grid(spark, data_dir))


ID_COLLISION_AUDIT_SQL = f"""
WITH {sql.PANEL_CTES}
SELECT *, count(*) OVER (PARTITION BY id) AS sharing_documents
FROM {with_export_id("grid")} QUALIFY sharing_documents > 1
"""


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, changed, missing and orphaned documents per location against a fresh run."""
    return panel_audits.reconcile(
        stored_documents(spark, data_dir), read_report_totals(spark, data_dir)
    )


STORE_RECONCILIATION_SQL = f"""
WITH {sql.PANEL_CTES},
paired AS (
    FROM (
        SELECT state, country, record_date, [{sql.COUNT_COLUMNS_SQL}]::BIGINT[] AS kept FROM stored_documents)
    FULL JOIN (SELECT state, country, record_date, [{sql.COUNT_COLUMNS_SQL}] AS fresh FROM deltas)
    USING (state, country, record_date))
SELECT state, country, count(*) FILTER (kept = fresh) AS same_documents,
    count(*) FILTER (kept <> fresh) AS changed_documents,
    count(*) FILTER (kept IS NULL) AS missing_documents,
    count(*) FILTER (fresh IS NULL) AS orphan_documents,
    min(record_date) FILTER (kept IS DISTINCT FROM fresh) AS first_difference
FROM paired GROUP BY ALL
"""


def feed_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where the dashboard feed's increments do not match its running totals."""
    return panel_audits.find_inconsistent_increments(read_feed_records(spark, data_dir))


FEED_CONSISTENCY_AUDIT_SQL = f"""
WITH {sql.RECORDS_CTE},
days AS (
    SELECT country, state, record_date, 'cases' AS measure, max(new_cases) AS stated_new,
        max(total_cases) AS total
    FROM dated GROUP BY ALL
    UNION ALL
    SELECT country, state, record_date, 'deaths', max(new_deaths), max(total_deaths)
    FROM dated GROUP BY ALL)
SELECT d.* EXCLUDE (total), d.total - p.total AS implied_new
FROM days d JOIN days p
    ON (p.country, p.state, p.measure, p.record_date + 1)
     = (d.country, d.state, d.measure, d.record_date)
WHERE d.stated_new <> implied_new
"""
