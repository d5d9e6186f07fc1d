"""Union rows from CSV files with different schemas by column name."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.arrays import array_literal
from panelkit.functions.text import csv_cells, get_non_empty_cell, strip_bom
from panelkit.operators.lookups import join_lookup

MAX_STACKED_COLUMNS = 10_000
# Column metadata key that stores the original header name verbatim.
HEADING = "heading"


def collect_header_names(headers: DataFrame) -> list[str]:
    """Collect distinct names from headers (``file_path``, ``line_text``) in file, column order."""
    cells = headers.select(
        "file_path", F.posexplode(_parse_header_cells()).alias("position", "name")
    )
    first_seen = cells.groupBy("name").agg(
        F.min(F.struct("file_path", "position")).alias("seen")
    )
    name_rows = (
        first_seen.filter(F.col("name") != "")
        .orderBy("seen")
        .take(MAX_STACKED_COLUMNS + 1)
    )
    if len(name_rows) > MAX_STACKED_COLUMNS:
        raise ValueError(
            f"the headers hold over {MAX_STACKED_COLUMNS} names; say which to read"
        )
    return [row.name for row in name_rows]


def union_by_header(
    lines: DataFrame,
    headers: DataFrame,
    names: Sequence[str],
    on: str,
    keep: Sequence[str],
) -> DataFrame:
    """Parse ``line_text`` into one string column per name, followed by the ``keep`` columns.

    ``on`` is the join key between lines and headers. Empty cells and columns missing from a file
    are null. If a header repeats a name, the first occurrence is used. Spark column names are
    case-insensitive, so a name that collides with an earlier or kept column gets a numeric suffix.
    """
    layouts = headers.withColumn("names", _parse_header_cells())
    positions = F.transform(
        array_literal(names, "string"),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    layouts = layouts.withColumn("positions", positions).drop("names", "line_text")
    joined = join_lookup(lines, layouts, [on]).withColumn(
        "cells", csv_cells(F.col("line_text"))
    )
    value_columns = [
        get_non_empty_cell(F.col("cells"), F.col("positions")[i]).alias(
            alias, metadata={HEADING: name}
        )
        for i, (name, alias) in enumerate(
            zip(names, _make_unique_column_names(names, keep))
        )
    ]
    return joined.select(*value_columns, *keep)


def _parse_header_cells() -> Column:
    return csv_cells(strip_bom(F.col("line_text")))


def _make_unique_column_names(
    names: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    used_names = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(unique_names[-1].lower())
    return unique_names
