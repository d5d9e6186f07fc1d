"""Preserve every column of archived files whose schemas are not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.arrays import array_literal
from panelkit.operators.lookups import join_lookup
from panelkit.operators.stacking import HEADING, collect_header_names, union_by_header
from panelkit.sinks.folders import overwrite_writer
from panelkit.sources.line_archive import filter_csv_lines
from panelkit.storage.scratch import materialize

LINE_KEY = ["file_path", "line_no"]


def archive_all_columns(lines: DataFrame, target: str) -> None:
    """Overwrite ``target`` with one row per data line and one string column per header name.

    Columns are ordered by first appearance across the sorted files, followed by each row's
    ``file_path`` and ``line_no`` in the line archive. No line is rejected.
    """
    lines = filter_csv_lines(lines)
    header_keys = materialize(
        lines.groupBy("file_path").agg(F.min("line_no").alias("line_no"))
    )
    headers = materialize(
        join_lookup(lines, header_keys, LINE_KEY, "left_semi", stored=True).drop(
            "line_no"
        )
    )
    data_lines = join_lookup(lines, header_keys, LINE_KEY, "left_anti", stored=True)
    unioned = union_by_header(
        data_lines,
        headers,
        collect_header_names(headers),
        on="file_path",
        keep=LINE_KEY,
    )
    overwrite_writer(unioned, target).parquet(target)


def unpivot_archive(df: DataFrame) -> DataFrame:
    """Unpivot an archive to one row per non-null cell, with ``column_no`` and ``column_name``."""
    header_names = [
        field.metadata[HEADING] for field in df.schema if HEADING in field.metadata
    ]
    cell_cols = [f"cell_{i}" for i in range(len(header_names))]
    cells = F.posexplode(F.array(*cell_cols).cast("array<string>")).alias(
        "at", "cell_text"
    )
    return (
        df.toDF(*cell_cols, *LINE_KEY)
        .select(*LINE_KEY, cells)
        .dropna(subset="cell_text")
        .select(
            *LINE_KEY,
            (F.col("at") + 1).alias("column_no"),
            F.get(array_literal(header_names, "string"), "at").alias("column_name"),
            "cell_text",
        )
    )
