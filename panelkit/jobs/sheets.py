"""Time-series sheets: wide-format CSVs per measure, with a row per location and a column per date."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.columns import DATE, PANEL_KEY, LOCATION_KEY, TOTALS
from panelkit.functions.arrays import array_literal
from panelkit.operators.axis import axis_from_dates, report_dates
from panelkit.sinks.csv_files import PER_TASK, FileCount, write_csv
from panelkit.sources.csv_tables import build_csv_reader
from panelkit.storage.scratch import materialize


def write_sheets(
    documents: DataFrame, output_dir: str, file_count: FileCount = PER_TASK
) -> None:
    """Pivot each total by date and overwrite its subdirectory under ``output_dir``.

    There is one column per distinct date in ``documents``. A cell is empty if the location has no
    document for that date. All three sheets share a single shuffle by location.
    """
    dates = report_dates(documents)
    series = F.map_from_entries(
        F.collect_list(F.struct(DATE, F.struct(*TOTALS)))
    ).alias("series")
    cells = F.transform(axis_from_dates(dates), lambda day: F.col("series")[day]).alias(
        "cells"
    )
    locations = materialize(
        documents.groupBy(*LOCATION_KEY).agg(series).select(*LOCATION_KEY, cells)
    )
    for measure in TOTALS:
        date_columns = [
            f"cells[{i}].{measure} AS `{day}`" for i, day in enumerate(dates)
        ]
        write_csv(
            locations.selectExpr(*LOCATION_KEY, *date_columns),
            f"{output_dir}/{measure}",
            file_count,
        )


def read_sheets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the sheets to one row per location and date, with ``date_no`` and bigint totals.

    Dates are parsed from the headers, and ``date_no`` is the 1-based position among the date
    columns. Empty cells are read as null.
    """
    measure_dfs = []
    for measure in TOTALS:
        sheet = build_csv_reader(spark, f"{input_dir}/{measure}").csv(
            f"{input_dir}/{measure}", enforceSchema=False
        )
        date_columns = sheet.columns[len(LOCATION_KEY) :]
        values = F.posexplode(F.array(*date_columns).cast("array<bigint>")).alias(
            "at", measure
        )
        day = F.get(
            array_literal(map(date.fromisoformat, date_columns), "date"), "at"
        ).alias(DATE)
        unpivoted = sheet.select(*LOCATION_KEY, values).fillna("", list(LOCATION_KEY))
        measure_dfs.append(
            unpivoted.select(
                *LOCATION_KEY, day, (F.col("at") + 1).alias("date_no"), measure
            )
        )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), measure_dfs
    )
    return combined.groupBy(*PANEL_KEY).agg(
        *[F.max(c).alias(c) for c in ("date_no", *TOTALS)]
    )
