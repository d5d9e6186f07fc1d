"""Publishing jobs, output schemas and ids for exports and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.columns import DATE, PANEL_KEY, TOTALS
from panelkit.functions.ids import export_id
from panelkit.jobs.sheets import read_sheets, write_sheets
from panelkit.jobs.snapshot import run_snapshot
from panelkit.operators.documents import to_documents, to_export
from panelkit.operators.rows import with_global_row_number
from panelkit.plans import sql_parts as sql
from panelkit.plans.inputs import restore_archive, stored_documents
from panelkit.plans.murmur_sql import with_export_id
from panelkit.plans.panels import daily_deltas, entity_date_grid
from panelkit.sinks.bulk import DEFAULT_INDEX, read_bulk_files, write_bulk_files
from panelkit.sinks.csv_files import PER_TASK, FileCount, write_csv
from panelkit.sinks.documents import DocumentTable
from panelkit.sources.csv_tables import read_export, reload_export
from panelkit.sources.warehouse import read_aliases
from panelkit.storage.scratch import create_temp_dir


def csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot job on the archived files with the CSV sink and return the export."""
    temp_dir = create_temp_dir(spark, "export")
    _run_on_archive(spark, data_dir, "csv", temp_dir)
    return read_export(spark, f"{temp_dir}/output")


CSV_EXPORT_JOB_SQL = f"""
WITH {sql.FILE_PANEL_CTES} SELECT {sql.EXPORT_FIELDS} FROM {with_export_id("deltas")}
"""


def document_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot job on the archive, upsert into the stored documents and return the result."""
    temp_dir = create_temp_dir(spark, "publish")
    store = DocumentTable(spark, f"{temp_dir}/output")
    store.publish(to_documents(stored_documents(spark, data_dir)))
    _run_on_archive(spark, data_dir, "es", temp_dir)
    return store.read()


# DuckDB has no xxHash64, so the SQL for document stores and bulk files omits the 64-bit id.
_PUBLISHED_OVER_STORE = f"""
SELECT {sql.DOCUMENT_FIELDS} FROM deltas
UNION ALL
SELECT {sql.DOCUMENT_FIELDS}
FROM stored_documents ANTI JOIN deltas USING (state, country, record_date)
"""

DOCUMENT_PUBLISH_JOB_SQL = f"WITH {sql.FILE_PANEL_CTES} {_PUBLISHED_OVER_STORE}"


def snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot job on the archived files with the bulk sink and return the documents."""
    temp_dir = create_temp_dir(spark, "snapshot")
    _run_on_archive(spark, data_dir, "bulk", temp_dir)
    return read_bulk_files(spark, f"{temp_dir}/output")


_BULK_REQUESTS = (
    f"SELECT '{DEFAULT_INDEX}' AS indexName, {sql.DOCUMENT_FIELDS} FROM deltas"
)

SNAPSHOT_JOB_SQL = f"WITH {sql.FILE_PANEL_CTES} {_BULK_REQUESTS}"


def bulk_document_export(
    spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX
) -> DataFrame:
    """Write the delta panel as bulk request files and read them back."""
    output_dir = create_temp_dir(spark, "bulk")
    write_bulk_files(to_documents(daily_deltas(spark, data_dir)), output_dir, index)
    return read_bulk_files(spark, output_dir)


BULK_DOCUMENT_EXPORT_SQL = f"WITH {sql.PANEL_CTES} {_BULK_REQUESTS}"


def keyed_document_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delta panel into the stored documents and return the result."""
    store = DocumentTable(spark, create_temp_dir(spark, "store"))
    store.publish(to_documents(stored_documents(spark, data_dir)))
    store.publish(to_documents(daily_deltas(spark, data_dir)))
    return store.read()


KEYED_DOCUMENT_SINK_SQL = f"WITH {sql.PANEL_CTES} {_PUBLISHED_OVER_STORE}"


def csv_single_file_sink(
    spark: SparkSession, data_dir: str, files: FileCount = PER_TASK
) -> DataFrame:
    """Export the stored documents to CSV and read them back. Pass ``files=1`` for a single file."""
    output_dir = create_temp_dir(spark, "dump")
    write_csv(to_export(stored_documents(spark, data_dir)), output_dir, files)
    return read_export(spark, output_dir)


CSV_SINGLE_FILE_SINK_SQL = (
    f"SELECT {sql.EXPORT_FIELDS} FROM {with_export_id('stored_documents')}"
)


def export_reload_job(
    spark: SparkSession, data_dir: str, files: FileCount = PER_TASK
) -> DataFrame:
    """Export the delta panel to the given number of CSV files and reload them for charting."""
    output_dir = create_temp_dir(spark, "reload")
    write_csv(to_export(daily_deltas(spark, data_dir)), output_dir, files)
    return reload_export(spark, output_dir)


EXPORT_RELOAD_JOB_SQL = f"""
WITH {sql.PANEL_CTES}
SELECT * EXCLUDE (id) FROM (SELECT {sql.EXPORT_FIELDS} FROM (SELECT *, NULL AS id FROM deltas))
"""


def wide_time_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored totals as sheets pivoted by date and read them back in long format."""
    output_dir = create_temp_dir(spark, "sheets")
    write_sheets(stored_documents(spark, data_dir), output_dir)
    return read_sheets(spark, output_dir).withColumns(
        {name: F.col(name).cast("int") for name in TOTALS}
    )


WIDE_TIME_SERIES_JOB_SQL = """
SELECT state, country, record_date, dense_rank() OVER (ORDER BY record_date)::INT AS date_no,
    total_confirmed, total_deaths, total_recovered
FROM (SELECT DISTINCT state, country FROM stored_documents)
CROSS JOIN (SELECT DISTINCT record_date FROM stored_documents)
LEFT JOIN stored_documents USING (state, country, record_date)
"""


def rename_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and reorder the delta panel's columns to match the export schema."""
    return to_export(daily_deltas(spark, data_dir))


RENAME_TOTALS_SQL = (
    f"WITH {sql.PANEL_CTES} SELECT {sql.EXPORT_FIELDS} FROM {with_export_id('deltas')}"
)


def document_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the delta panel to index documents keyed by the 32-bit id."""
    return to_documents(daily_deltas(spark, data_dir), id_bits=32)


DOCUMENT_PROJECTION_SQL = f"""
WITH {sql.PANEL_CTES} SELECT id::BIGINT AS id, {sql.DOCUMENT_FIELDS} FROM {with_export_id("deltas")}
"""


def document_hash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored document's 32-bit id for matching against exports and older indexes."""
    return stored_documents(spark, data_dir).select(*PANEL_KEY, export_id().alias("id"))


DOCUMENT_HASH_IDS_SQL = f"""
SELECT state, country, record_date, id FROM {with_export_id("stored_documents")}
"""


def hash_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 32-bit export id for each row of the location-date grid."""
    return entity_date_grid(spark, data_dir).withColumn("id", export_id())


HASH_ID_SQL = f"WITH {sql.PANEL_CTES} FROM {with_export_id('grid')}"


def panel_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored totals by country, state and descending date, and add a global row number."""
    totals_df = stored_documents(spark, data_dir).select(*PANEL_KEY, *TOTALS)
    return with_global_row_number(totals_df, ["country", "state", F.desc(DATE)])


PANEL_SORT_SQL = """
SELECT row_number() OVER (ORDER BY country, state, record_date DESC) AS row_no, state, country,
    record_date, total_confirmed, total_deaths, total_recovered
FROM stored_documents ORDER BY row_no
"""


def _run_on_archive(spark: SparkSession, data_dir: str, sink: str, folder: str) -> None:
    run_snapshot(
        spark,
        restore_archive(spark, data_dir),
        sink,
        f"{folder}/output",
        aliases=read_aliases(spark, data_dir),
        quarantine=f"{folder}/quarantine",
        files=PER_TASK,
        allow_empty=True,
    )
