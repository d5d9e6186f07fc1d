"""Queries that read CSV files by column position, by header name, or with schema inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.columns import DATE, RAW_LOCATION_COLUMNS
from panelkit.jobs.drift_archive import archive_all_columns, unpivot_archive
from panelkit.operators import tidy
from panelkit.operators.cleanse import with_file_date
from panelkit.operators.file_audits import infer_file_schemas
from panelkit.plans import sql_parts as sql
from panelkit.plans.inputs import read_raw_reports, restore_archive, stored_documents
from panelkit.sinks.csv_files import write_csv
from panelkit.sources.csv_tables import read_inferred
from panelkit.sources.line_archive import archived_path
from panelkit.sources.report_files import (
    REPORT_HEADER,
    read_by_header,
    read_report_files,
)
from panelkit.sources.warehouse import read_table
from panelkit.storage.scratch import create_temp_dir


def csv_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived daily files with the fixed schema, parsing the date from each file name."""
    reports_df = read_report_files(spark, restore_archive(spark, data_dir))
    return reports_df.withColumn("file_path", archived_path(F.col("file_path")))


CSV_SNAPSHOT_SCAN_SQL = f"""
WITH {sql.FILE_ROWS_CTES}
SELECT file_path, {sql.FILE_DATE} AS record_date, {sql.REPORT_CELLS} FROM file_rows
"""


def file_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date parsed from the file name to each report row, or null if there is none."""
    return with_file_date(read_raw_reports(spark, data_dir)).select(
        "file_path", *RAW_LOCATION_COLUMNS, DATE
    )


FILE_DATE_COLUMN_SQL = f"""
SELECT file_path, province_state, country_region, {sql.FILE_DATE} AS record_date FROM daily_reports
"""


def file_stem_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source file name, without directory or extension, to each report row."""
    return tidy.with_file_stem(
        read_raw_reports(spark, data_dir).select("file_path", *RAW_LOCATION_COLUMNS)
    )


FILE_STEM_COLUMN_SQL = f"""
SELECT file_path, province_state, country_region, {sql.FILE_STEM} AS UpdatedDate FROM daily_reports
"""


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived files by column name, keeping all columns as strings in first-seen order."""
    return _read_archive_by_header(spark, data_dir, None)


def rename_drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shorten the column names of the unioned files and drop the coordinate columns."""
    return tidy.shorten_columns(union_by_name(spark, data_dir))


def schema_drift_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived files to one merged-schema table and return its non-null values unpivoted."""
    output_dir = create_temp_dir(spark, "drift")
    archive_all_columns(read_table(spark, data_dir, "report_lines"), output_dir)
    return unpivot_archive(spark.read.parquet(output_dir))


SCHEMA_DRIFT_ARCHIVE_JOB_SQL = f"""
WITH {sql.LINES_CTES},
titles AS (
    SELECT file_path, column_name, min(place) AS place
    FROM (
        SELECT *, generate_subscripts(names, 1) AS place, unnest(names) AS column_name FROM headers)
    WHERE column_name <> '' GROUP BY ALL),
numbers AS (
    SELECT column_name, row_number() OVER (ORDER BY min((file_path, place)))::INT AS column_no
    FROM titles GROUP BY column_name)
SELECT file_path, line_no, column_no, column_name, cells[place] AS cell_text
FROM data_lines JOIN titles USING (file_path) JOIN numbers USING (column_name)
WHERE cell_text IS NOT NULL
"""


def header_aligned_cleanse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploration table: union files by header name, add file stems and clean locations."""
    unioned_df = _read_archive_by_header(spark, data_dir, tidy.TIDY_INPUT_COLUMNS)
    return tidy.tidy_reports(unioned_df, read_table(spark, data_dir, "country_aliases"))


_TIDIED_CELLS = ", ".join(
    f'{sql.cell_by_header_sql(name)} AS "{name}"' for name in tidy.TIDY_INPUT_COLUMNS
)
_TIDY_COUNTS = ", ".join(
    sql.parse_number_sql(name, r"[+-]?\d+(\.\d+)?") + f" AS {name}"
    for name in tidy.COUNT_NAMES
)

HEADER_ALIGNED_CLEANSE_JOB_SQL = f"""
WITH {sql.LINES_CTES},
stacked AS (SELECT {_TIDIED_CELLS}, file_path FROM data_lines JOIN headers USING (file_path)),
named AS (
    SELECT *, "Province/State" AS province_state,
        coalesce(canonical_name, "Country/Region") AS Country
    FROM stacked LEFT JOIN country_aliases ON spelling = "Country/Region")
SELECT coalesce({sql.LOOSE_STATE}, Country) AS State, Country, "Last Update" AS LastUpdateTimestamp,
    {_TIDY_COUNTS}, {sql.FILE_STEM} AS UpdatedDate
FROM named
"""


def csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the stored documents through CSV, inferring column names and types on read."""
    output_dir = create_temp_dir(spark, "documents-csv")
    write_csv(stored_documents(spark, data_dir), output_dir)
    return read_inferred(spark, output_dir, text_columns=("state", "country"))


CSV_INFERRED_SCAN_SQL = """
SELECT * REPLACE (nullif(state, '') AS state, nullif(country, '') AS country) FROM stored_documents
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each archived file to detect schema drift."""
    return infer_file_schemas(read_table(spark, data_dir, "report_lines"))


CSV_SCHEMA_INFERENCE_SQL = rf"""
WITH {sql.LINES_CTES},
titles AS (
    SELECT file_path, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM headers),
contents AS (
    SELECT titles.*, cells[column_no] AS cell FROM titles LEFT JOIN data_lines USING (file_path))
SELECT file_path, column_no, column_name,
    CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) THEN 'decimal'
        ELSE 'text'
    END AS inferred_type,
    count(cell) AS filled_cells,
    column_name IS NOT DISTINCT FROM {list(REPORT_HEADER)}[column_no] AS as_expected
FROM contents GROUP BY file_path, column_no, column_name
"""


def _read_archive_by_header(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None
) -> DataFrame:
    return read_by_header(
        spark, restore_archive(spark, data_dir), columns, named=archived_path
    )
