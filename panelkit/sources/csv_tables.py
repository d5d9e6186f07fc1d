"""Readers for fixed-layout CSV inputs: exports, the dashboard feed and the census file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelkit.columns import COUNTS, DATE, LOCATION_KEY
from panelkit.operators.documents import EXPORT_SCHEMA, camel_case
from panelkit.sources.dialect import CSV_WITH_HEADER_OPTIONS, LINE_BREAK_MARKERS
from panelkit.sources.warehouse import SCHEMAS
from panelkit.storage.filesystem import HadoopPath


def read_inferred(
    spark: SparkSession, path: str, text_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a directory of CSV files with headers, inferring the schema.

    ``text_columns`` remain strings even if they look like numbers or dates. Empty fields are null.
    """
    reader = build_csv_reader(spark, path)
    inferred_schema = reader.csv(path, inferSchema=True).schema
    fields = [
        StructField(f.name, StringType()) if f.name in text_columns else f
        for f in inferred_schema
    ]
    return reader.schema(StructType(fields)).csv(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export using `EXPORT_SCHEMA`."""
    return (
        build_csv_reader(spark, path)
        .schema(EXPORT_SCHEMA)
        .csv(path)
        .fillna("", list(LOCATION_KEY))
    )


def reload_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export for charting: infer the schema, drop ``id`` and cast counts to bigint."""
    df = (
        read_inferred(spark, path, text_columns=LOCATION_KEY)
        .drop("id")
        .fillna("", list(LOCATION_KEY))
    )
    dtypes = {
        camel_case(DATE): "date",
        **{camel_case(name): "bigint" for name in COUNTS},
    }
    return df.withColumns(
        {c: F.col(c).cast(dtypes[c]) for c in df.columns if c in dtypes}
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the dashboard CSV as strings, selecting the columns of the ``dashboard_feed`` table."""
    df = build_csv_reader(spark, path).csv(path, enforceSchema=False)
    df = df.withColumnRenamed("date", "report_date")
    return df.select(*StructType.fromDDL(SCHEMAS["dashboard_feed"]).names)


def read_census(spark: SparkSession, path: str) -> DataFrame:
    """Read the census file using the ``census_population`` schema.

    Codes remain strings because they contain leading zeros and ``X``.
    """
    return (
        build_csv_reader(spark, path, "*")
        .csv(path, SCHEMAS["census_population"])
        .fillna("")
    )


def build_csv_reader(
    spark: SparkSession, path: str, file_glob: str = "*.csv"
) -> DataFrameReader:
    """Build a reader for files matching ``file_glob``, splittable unless a field is multiline."""
    multiline = _has_line_breaks(spark, path, file_glob)
    return spark.read.options(
        multiLine=multiline, pathGlobFilter=file_glob, **CSV_WITH_HEADER_OPTIONS
    )


def _has_line_breaks(spark: SparkSession, path: str, file_glob: str) -> bool:
    """Detect multiline fields from the marker file, or else by scanning for unbalanced quotes."""
    for has_line_breaks, marker in LINE_BREAK_MARKERS.items():
        if (HadoopPath(spark, path) / marker).exists():
            return has_line_breaks
    quoted_lines = spark.read.text(path, pathGlobFilter=file_glob).filter(
        F.col("value").contains('"')
    )
    return not quoted_lines.filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    ).isEmpty()
