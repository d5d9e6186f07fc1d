"""Readers for the input tables shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.cleanse import clean_report_rows
from panelkit.operators.dashboard import parse_feed
from panelkit.operators.panel import aggregate_daily_totals
from panelkit.sources.line_archive import restore_files
from panelkit.sources.warehouse import read_aliases, read_table
from panelkit.storage.scratch import create_temp_dir


def read_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw report rows."""
    return read_table(spark, data_dir, "daily_reports")


def read_revised_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report rows from late-arriving and corrected files."""
    return read_table(spark, data_dir, "report_revisions")


def read_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the original and revised report rows."""
    return read_raw_reports(spark, data_dir).unionByName(
        read_revised_reports(spark, data_dir)
    )


def read_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned report rows that pass validation."""
    return clean_report_rows(
        read_raw_reports(spark, data_dir), read_aliases(spark, data_dir), strict=False
    )


def read_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid report rows aggregated by location and date."""
    return aggregate_daily_totals(read_clean_reports(spark, data_dir))


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents published by previous runs."""
    return read_table(spark, data_dir, "stored_documents")


def read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard feed and parse it into typed columns."""
    return parse_feed(read_table(spark, data_dir, "dashboard_feed"))


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census population estimates."""
    return read_table(spark, data_dir, "census_population")


def restore_archive(spark: SparkSession, data_dir: str) -> str:
    """Restore the line archive to CSV files in the shared scratch directory and return their path."""
    lines_df = read_table(spark, data_dir, "report_lines")
    return restore_files(lines_df, create_temp_dir(spark, "files"))
