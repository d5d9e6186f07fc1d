"""Maintenance plans: republishing, revision merges, change feeds, version history and backfill."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.jobs.backfill import Backfill
from panelkit.jobs.republish import Republisher
from panelkit.jobs.totals_merge import LedgeredTotals, TotalsTable
from panelkit.operators.revisions import build_change_feed, build_version_history
from panelkit.plans import sql_parts as sql
from panelkit.plans.inputs import (
    read_all_deliveries,
    read_raw_reports,
    read_revised_reports,
)
from panelkit.sources.warehouse import read_aliases
from panelkit.storage.scratch import create_temp_dir

# Exclusive received_at cutoffs for the second and third ledger refreshes.
REFRESH_DAYS = ("2020-02-01", "2020-03-01")

_OLD_AND_NEW = f"""
old AS (WITH {sql.PANEL_CTES} FROM deltas),
new AS (WITH {sql.build_panel_ctes(sql.CURRENT_DELIVERIES)} FROM deltas)"""


def refresh_republish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports, republish with revisions applied, and return the stored documents."""
    job = Republisher(
        spark, create_temp_dir(spark, "republish"), read_aliases(spark, data_dir)
    )
    reports = read_raw_reports(spark, data_dir)
    job.publish(reports, run_no=1)
    job.refresh(reports, read_revised_reports(spark, data_dir), run_no=2)
    return job.store.read()


REFRESH_REPUBLISH_JOB_SQL = f"""
WITH {_OLD_AND_NEW}
SELECT *, 2 AS run_no FROM new
UNION ALL
SELECT *, 1 FROM old ANTI JOIN new USING (state, country, record_date)
"""


def incremental_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily totals, merge the revisions into them by key, and return the table."""
    totals = TotalsTable(
        spark, create_temp_dir(spark, "totals"), read_aliases(spark, data_dir)
    )
    totals.merge(reports=read_raw_reports(spark, data_dir))
    totals.merge(revisions=read_revised_reports(spark, data_dir))
    return totals.table.read()


INCREMENTAL_TOTALS_MERGE_SQL = (
    f"WITH {sql.build_panel_ctes(sql.CURRENT_DELIVERIES)} FROM totals"
)


def delivery_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the totals, merge revisions over three more runs, and return the delivery ledger."""
    totals = LedgeredTotals(
        spark, create_temp_dir(spark, "ledger"), read_aliases(spark, data_dir)
    )
    revisions = read_revised_reports(spark, data_dir)
    totals.merge(reports=read_raw_reports(spark, data_dir))
    snapshots = [
        revisions.filter(f"received_at < TIMESTAMP_NTZ '{cutoff}'")
        for cutoff in REFRESH_DAYS
    ]
    for run_no, received_revisions in enumerate([*snapshots, revisions], 2):
        totals.merge(run_no, revisions=received_revisions)
    return totals.ledger.read()


_REFRESH_NO = " + ".join(
    ["2", *(f"(received_at >= '{cutoff}')::INT" for cutoff in REFRESH_DAYS)]
)
_SEEN_BY_RUN = f"""(
    SELECT *, 1 AS run_no FROM daily_reports
    UNION ALL SELECT *, {_REFRESH_NO} FROM report_revisions)"""

DELIVERY_LEDGER_JOB_SQL = f"""
WITH {sql.build_clean_ctes(_SEEN_BY_RUN)},
deliveries AS (
    SELECT run_no, file_path, received_at, record_date, count(*) AS report_rows,
        count(reason) AS rejected_rows
    FROM screened GROUP BY ALL),
newest AS (
    SELECT run, file_path, max(received_at) AS latest
    FROM deliveries JOIN range(1, 5) runs(run) ON run_no <= run GROUP BY ALL),
standing AS (
    SELECT run AS run_no, record_date, count(DISTINCT (state, country)) AS places,
        sum(confirmed)::BIGINT AS cases
    FROM clean JOIN newest USING (file_path)
    WHERE received_at = latest AND clean.run_no <= run GROUP BY run, record_date)
SELECT run_no, own.file_path, received_at, record_date,
    CASE WHEN now.latest > received_at THEN 'ignored'
        WHEN earlier.latest < received_at THEN 'replaced' ELSE 'added' END AS outcome,
    report_rows, rejected_rows, coalesce(places, 0) AS places_after,
    coalesce(cases, 0) AS confirmed_after
FROM deliveries own LEFT JOIN standing USING (run_no, record_date)
JOIN newest now ON now.file_path = own.file_path AND now.run = own.run_no
LEFT JOIN newest earlier ON earlier.file_path = own.file_path AND earlier.run = own.run_no - 1
"""


def revision_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that revisions insert, update or delete, so consumers avoid a reload."""
    revisions = read_revised_reports(spark, data_dir)
    return build_change_feed(
        read_raw_reports(spark, data_dir), revisions, read_aliases(spark, data_dir)
    )


REVISION_CHANGE_FEED_SQL = f"""
WITH {_OLD_AND_NEW}
SELECT state, country, record_date,
    CASE WHEN old.state IS NULL THEN 'insert' WHEN new.state IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    new.* EXCLUDE (state, country, record_date),
    old.total_confirmed AS old_total_confirmed, old.new_confirmed AS old_new_confirmed
FROM old FULL JOIN new USING (state, country, record_date)
WHERE old IS DISTINCT FROM new
"""


def totals_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history (SCD Type 2) of the daily totals for point-in-time queries."""
    return build_version_history(
        read_all_deliveries(spark, data_dir), read_aliases(spark, data_dir)
    )


TOTALS_VERSION_HISTORY_SQL = f"""
WITH {sql.build_clean_ctes(sql.ALL_DELIVERIES)},
deliveries AS (SELECT DISTINCT file_path, record_date, received_at FROM screened),
moments AS (SELECT DISTINCT record_date, received_at AS moment FROM deliveries),
in_force AS (
    SELECT moment, file_path, max(received_at) AS received_at
    FROM moments JOIN deliveries USING (record_date) WHERE received_at <= moment GROUP BY ALL),
snapshots AS (
    SELECT state, country, record_date, moment, {sql.MEASURE_SUMS_SQL}
    FROM in_force JOIN clean USING (file_path, received_at) GROUP BY ALL),
changes AS (
    FROM (SELECT DISTINCT state, country, record_date FROM clean)
    JOIN moments USING (record_date)
    LEFT JOIN snapshots USING (state, country, record_date, moment)
    QUALIFY [confirmed, deaths, recovered] IS DISTINCT FROM lag([confirmed, deaths, recovered])
        OVER (PARTITION BY state, country, record_date ORDER BY moment))
SELECT state, country, record_date, moment AS valid_from,
    lead(moment) OVER (PARTITION BY state, country, record_date ORDER BY moment) AS valid_to,
    confirmed, deaths, recovered
FROM changes QUALIFY confirmed IS NOT NULL
"""


def resumable_panel_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one month, resume to completion in a new job, and return the table."""
    work_dir = create_temp_dir(spark, "backfill")
    reports = read_raw_reports(spark, data_dir)
    aliases = read_aliases(spark, data_dir)
    Backfill(spark, work_dir).run(reports, aliases, max_months=1)
    resumed_job = Backfill(spark, work_dir)
    resumed_job.run(reports, aliases)
    return resumed_job.table.read()


RESUMABLE_PANEL_BACKFILL_SQL = f"""
WITH {sql.PANEL_CTES} SELECT date_trunc('month', record_date)::DATE AS month_start, * FROM deltas
"""
