"""Read directories of daily CSV files, mapping columns by position or by each file's header.

Lines are delimited by a line feed, and one trailing carriage return is stripped. Lines that are
empty or contain only spaces are skipped. The first remaining line of a file is its header and the
rest are data rows. Spark's CSV reader follows different rules, so the files are read as text and
parsed with column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from panelkit.columns import DATE, MEASURES, COORDINATE_COLUMNS, REPORT_COLUMNS
from panelkit.functions.numbers import parse_int, parse_number
from panelkit.functions.paths import file_date
from panelkit.functions.text import csv_cells, get_non_empty_cell, is_blank
from panelkit.operators.rows import with_pushdown_barrier
from panelkit.operators.stacking import collect_header_names, union_by_header
from panelkit.storage.filesystem import HadoopPath
from panelkit.storage.scratch import materialize

# The header of a full daily file. Early files have only the first six columns.
REPORT_HEADER = (
    "Province/State",
    "Country/Region",
    "Last Update",
    "Confirmed",
    "Deaths",
    "Recovered",
    "Latitude",
    "Longitude",
)

# By default a file stream ignores files that are a week older than the newest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_CSV_LINE_OPTIONS = {
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": True,
    "lineSep": "\n",
}


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``.csv`` files under a directory (or directory glob), mapping columns by position.

    Short lines are padded with nulls and extra fields are ignored. An invalid numeric value becomes
    null without affecting the rest of its row. ``file_path`` is relative to ``folder``, and
    ``record_date`` is parsed from the file name.
    """
    return _parse_reports(spark, spark.read, folder)


def stream_report_files(
    spark: SparkSession, folder: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Streaming version of `read_report_files`. Each file is processed once, even if it is late."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, **MAX_FILE_AGE_OPTIONS
    )
    return _parse_reports(spark, reader, folder)


def read_by_header(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] | None = None,
    named: Callable[[Column], Column] = lambda path: path,
) -> DataFrame:
    """Union CSV files of any schema by column name, as strings, followed by ``file_path``.

    If ``columns`` is omitted, all columns are returned in order of first appearance, with files
    sorted by path. ``named`` maps a path relative to ``folder`` to the one used for sorting and
    output.

    This takes two passes regardless of the number of files and schemas. The first extracts the
    header from each file's first split without parsing other lines, and the second reads the data.
    """
    lines = _read_lines(spark.read, folder)
    path = named(_relative_path(spark, folder, F.col("file"))).alias("file_path")
    headers = materialize(
        _read_lines(spark.read, folder, only_openings=True).filter("is_header")
    )
    headers = headers.select("file", path, "line_text")
    column_names = collect_header_names(headers) if columns is None else list(columns)
    data_lines = lines.filter(~F.col("is_header")).drop("is_header")
    return union_by_header(
        data_lines, headers, column_names, on="file", keep=["file_path"]
    )


def _read_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, only_openings: bool = False
) -> DataFrame:
    """Return ``file``, ``line_text`` and ``is_header`` for each non-blank line."""
    raw_line = F.col("value")
    metadata = F.col("_metadata")
    is_first_split = metadata.file_block_start == 0
    lines = reader.options(**_CSV_LINE_OPTIONS).text(folder)
    text = F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)
    # Marked nondeterministic so that filters are never pushed below header detection.
    flag_headers_udf = F.arrow_udf(_flag_headers, "boolean").asNondeterministic()
    is_header = flag_headers_udf(
        F.xxhash64(metadata.file_path, metadata.file_block_start),
        is_first_split & ~is_blank(text),
        is_first_split & (metadata.file_block_length < metadata.file_size),
    )
    lines = (lines.filter(is_first_split) if only_openings else lines).select(
        metadata.file_path.alias("file"),
        text.alias("line_text"),
        is_header.alias("is_header"),
    )
    return lines.filter(~is_blank(F.col("line_text")))


def _flag_headers(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Flag the first eligible line of each split, given only a split ID and two flags per line.

    A task reads each of its splits sequentially, but no column expression can detect the boundaries.
    """
    last_split_id, pending_splits = None, set()
    for batch in batches:
        split_ids, is_eligible, has_more_splits = (
            arr.to_numpy(zero_copy_only=False) for arr in batch
        )
        eligible_ids = split_ids[is_eligible]
        is_first = np.ones(len(eligible_ids), bool)
        is_first[:1], is_first[1:] = (
            eligible_ids[:1] != last_split_id,
            eligible_ids[1:] != eligible_ids[:-1],
        )
        pending_splits = (
            pending_splits | set(np.unique(split_ids[has_more_splits]))
        ) - {last_split_id, *eligible_ids[is_first]}
        last_split_id = eligible_ids[-1] if len(eligible_ids) else last_split_id
        is_header = np.zeros(len(split_ids), bool)
        is_header[is_eligible] = is_first
        yield pa.array(is_header)
    if pending_splits:
        raise ValueError(
            "a file is blank beyond its first split, so its header cannot be found"
        )


def _parse_reports(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    parsers = {
        **dict.fromkeys(MEASURES, parse_int),
        **dict.fromkeys(COORDINATE_COLUMNS, parse_number),
    }
    cells = {
        name: get_non_empty_cell(F.col("cells"), i)
        for i, name in enumerate(REPORT_COLUMNS)
    }
    cells |= {name: parse(cells[name]) for name, parse in parsers.items()}
    uri = F.col("file")
    df = _read_lines(reader, folder).filter(~F.col("is_header"))
    df = with_pushdown_barrier(df, "cells", csv_cells(F.col("line_text")))
    return with_pushdown_barrier(df, DATE, file_date(uri)).select(
        _relative_path(spark, folder, uri).alias("file_path"),
        DATE,
        *[cell.alias(name) for name, cell in cells.items()],
    )


def _relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Return the URL-decoded path relative to ``folder``, always including the file name."""
    depth = HadoopPath(spark, folder).depth()
    relative_uri = F.regexp_replace(
        uri, rf"\A[^/]*(?://[^/]*)?/(?:[^/]*/){{0,{depth}}}", ""
    )
    return F.url_decode(F.replace(relative_uri, F.lit("+"), F.lit("%2B")))
