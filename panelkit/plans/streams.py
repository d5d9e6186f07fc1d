"""Streaming plans that replay the full input in unordered batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import sql_parts as sql
from panelkit.plans.inputs import (
    read_all_deliveries,
    read_raw_reports,
    stored_documents,
)
from panelkit.sources.line_archive import archived_path
from panelkit.sources.warehouse import read_aliases, read_table
from panelkit.storage.scratch import create_temp_dir
from panelkit.streaming.aggregates import (
    DailyTotalsJob,
    SlidingWindowJob,
    ThresholdAlertsJob,
)
from panelkit.streaming.documents import DeltaDocumentsJob
from panelkit.streaming.ingest import CleanReportsJob, DeduplicateReportsJob
from panelkit.streaming.replacements import CurrentCountryTotalsJob
from panelkit.streaming.replay import replay_files, replay_rows


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived files through a watched directory and return the cleaned reports."""
    job = CleanReportsJob(
        spark, create_temp_dir(spark, "ingest"), read_aliases(spark, data_dir)
    )
    clean_reports = replay_files(job, read_table(spark, data_dir, "report_lines"))
    return clean_reports.withColumn("file_path", archived_path(F.col("file_path")))


STREAM_FILE_INGEST_SQL = f"""
WITH {sql.FILE_PANEL_CTES}
SELECT file_path, record_date, state, country, confirmed, deaths, recovered FROM clean
"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate streamed report rows into totals per location and date."""
    job = DailyTotalsJob(
        spark, create_temp_dir(spark, "live-totals"), read_aliases(spark, data_dir)
    )
    return replay_rows(job, read_raw_reports(spark, data_dir))


STREAM_DAILY_TOTALS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT state, country, record_date, {sql.MEASURE_SUMS_SQL}, count(*) AS report_rows,
    max(received_at) AS last_received_at
FROM clean GROUP BY ALL
"""


def stream_delta_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the delta panel from streamed reports, correcting earlier results for late rows."""
    job = DeltaDocumentsJob(
        spark, create_temp_dir(spark, "live-panel"), read_aliases(spark, data_dir)
    )
    return replay_rows(job, read_raw_reports(spark, data_dir))


STREAM_DELTA_DOCUMENTS_SQL = f"WITH {sql.PANEL_CTES} FROM deltas"


def stream_file_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update totals per country and date as corrected files supersede earlier versions."""
    work_dir = create_temp_dir(spark, "live-countries")
    job = CurrentCountryTotalsJob(spark, work_dir, read_aliases(spark, data_dir))
    return replay_rows(job, read_all_deliveries(spark, data_dir))


STREAM_FILE_REPLACEMENTS_SQL = f"""
WITH {sql.build_clean_ctes(sql.CURRENT_DELIVERIES)}
SELECT country, record_date, {sql.MEASURE_SUMS_SQL}, count(DISTINCT file_path) AS source_files
FROM clean GROUP BY ALL
"""


def stream_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a report stream that contains redelivered rows and files."""
    job = DeduplicateReportsJob(spark, create_temp_dir(spark, "distinct"))
    return replay_rows(job, read_all_deliveries(spark, data_dir))


STREAM_DISTINCT_REPORTS_SQL = f"""
SELECT DISTINCT file_path, {sql.REPORT_CELLS} FROM {sql.ALL_DELIVERIES}
"""


def stream_sliding_week_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed feed rows per country over a seven-day window that slides daily."""
    job = SlidingWindowJob(spark, create_temp_dir(spark, "weeks"))
    return replay_rows(job, read_table(spark, data_dir, "dashboard_feed"))


STREAM_SLIDING_WEEK_CASES_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT country, record_date + ahead::INT AS window_end, count(*) AS feed_rows,
    coalesce(sum(new_cases), 0) AS new_cases, coalesce(sum(new_deaths), 0) AS new_deaths
FROM (SELECT *, unnest(range(7)) AS ahead FROM dated) GROUP BY ALL
"""


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream documents and track when each location first reached 100, 1,000 and 10,000 cases."""
    job = ThresholdAlertsJob(spark, create_temp_dir(spark, "alerts"))
    alerts = replay_rows(job, stored_documents(spark, data_dir))
    return alerts.withColumn("total_confirmed", F.col("total_confirmed").cast("int"))


STREAM_THRESHOLD_ALERTS_SQL = """
SELECT DISTINCT ON (state, country, threshold)
    state, country, threshold, record_date AS reached_on, total_confirmed
FROM (SELECT *, unnest([100, 1000, 10000]) AS threshold FROM stored_documents)
WHERE total_confirmed >= threshold ORDER BY record_date
"""
