"""Schemas and readers for the Parquet tables used by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkit.sources.aliases import Aliases
from panelkit.sources.report_files import MAX_FILE_AGE_OPTIONS

_REPORT_SCHEMA = """
    file_path string, received_at timestamp_ntz, province_state string, country_region string,
    last_update string, confirmed int, deaths int, recovered int, latitude double, longitude double
"""
_ALIAS_SCHEMA = "spelling string, canonical_name string"
_PARQUET_READ_OPTIONS = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}

SCHEMAS = {
    "daily_reports": _REPORT_SCHEMA,
    "report_revisions": _REPORT_SCHEMA,
    "report_lines": "file_path string, line_no bigint, line_text string",
    "country_aliases": _ALIAS_SCHEMA,
    "state_aliases": _ALIAS_SCHEMA,
    "stored_documents": """
        record_date date, state string, country string, total_confirmed int, new_confirmed int,
        total_deaths int, new_deaths int, total_recovered int, new_recovered int
    """,
    "dashboard_feed": """
        report_date string, country_or_region string, province_or_state string, latitude string,
        longitude string, daily_new_cases string, running_total_cases string,
        daily_new_deaths string, running_total_deaths string, country_population_2018 string
    """,
    "census_population": """
        sumlev string, region_code string, division_code string, state_code string,
        area_name string, popestimate2019 bigint, popest18plus2019 bigint, pcnt_popest18plus double
    """,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a warehouse table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid inferring it from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream the ``.parquet`` files that arrive in a directory or its subdirectories."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, **MAX_FILE_AGE_OPTIONS
    )
    return reader.schema(schema).parquet(folder, **_PARQUET_READ_OPTIONS)


def check_required_columns(spark: SparkSession, folder: str, schema: str) -> None:
    """Raise if the Parquet files lack a schema column, which Spark would silently read as null."""
    expected_df = spark.read.schema(schema).parquet(folder, **_PARQUET_READ_OPTIONS)
    if not expected_df.isEmpty():
        actual_columns = spark.read.parquet(folder, **_PARQUET_READ_OPTIONS).columns
        if missing := [
            name for name in expected_df.columns if name not in actual_columns
        ]:
            raise ValueError(f"the files under {folder} lack {', '.join(missing)}")


def read_aliases(spark: SparkSession, data_dir: str) -> Aliases:
    """Read the country and state alias tables from the warehouse."""
    return Aliases(
        countries=read_table(spark, data_dir, "country_aliases"),
        states=read_table(spark, data_dir, "state_aliases"),
    )
