"""Aggregation on a one-degree grid and detection of contiguous hotspot regions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.columns import DATE, MEASURES, COORDINATE_COLUMNS
from panelkit.functions.geo import grid_cell, is_in_coordinate_range, is_usable_point
from panelkit.functions.numbers import sum_or_zero
from panelkit.operators.cleanse import with_file_date
from panelkit.operators.components import label_components
from panelkit.operators.dashboard import filter_valid_dates
from panelkit.operators.panel import measure_sums
from panelkit.operators.rows import with_pushdown_barrier

HOT_CELL_CASES = 50

_ROWS, _COLUMNS = 180, 360
# East and the three northern neighbours. Edges are undirected, which covers the other four.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def aggregate_by_grid_cell(reports: DataFrame) -> DataFrame:
    """Sum reports by date and grid cell, skipping those without a date or usable coordinates."""
    coordinates = [F.col(name) for name in COORDINATE_COLUMNS]
    geolocated = with_file_date(reports.filter(is_usable_point(*coordinates))).dropna(
        subset=DATE
    )
    cells = geolocated.groupBy(DATE, *grid_cell(*coordinates)).agg(*measure_sums())
    return cells.select(DATE, "cell_lat", "cell_lon", "report_rows", *MEASURES)


def find_hotspot_regions(
    records: DataFrame, min_cases: float = HOT_CELL_CASES
) -> DataFrame:
    """Group each week's adjacent hotspot cells into regions, wrapping across the antimeridian.

    A region is identified by its minimum (latitude, longitude) cell. After aggregation a week has
    at most 64,800 grid cells regardless of input size, so one task can label it in a single step.
    """
    points = with_pushdown_barrier(
        filter_valid_dates(records), "point", F.struct(*COORDINATE_COLUMNS)
    )
    latitude = F.col("point.latitude")
    longitude = F.col("point.longitude")
    # The feed defaults each unparseable coordinate to 0 independently, so neither may be 0.
    geolocated = points.filter(
        is_in_coordinate_range(latitude, longitude) & (latitude != 0) & (longitude != 0)
    )
    cells = geolocated.groupBy("week_start", *grid_cell(latitude, longitude)).agg(
        sum_or_zero("new_cases").alias("cell_cases")
    )
    hot_cells = cells.filter(F.col("cell_cases") >= min_cases)

    schema = f"{hot_cells.schema.toNullable().toDDL()}, region_lat int, region_lon int"
    region_window = Window.partitionBy("week_start", "region_lat", "region_lon")
    return (
        hot_cells.groupBy("week_start")
        .applyInArrow(_label_regions, schema)
        .select(
            "*",
            F.count("*").over(region_window).alias("region_cells"),
            F.sum("cell_cases").over(region_window).alias("region_cases"),
        )
    )


def _label_regions(week: pa.Table) -> pa.Table:
    week = week.sort_by([("cell_lat", "ascending"), ("cell_lon", "ascending")])
    row = week["cell_lat"].to_numpy() + 90
    column = week["cell_lon"].to_numpy() + 180
    cell_ids = np.arange(len(week))
    grid = np.full((_ROWS + 1, _COLUMNS), -1)
    grid[row, column] = cell_ids

    neighbours_by_offset = [
        grid[row + north, (column + east) % _COLUMNS]
        for north, east in _NEIGHBOUR_OFFSETS
    ]
    neighbour_ids = np.concatenate(neighbours_by_offset)
    has_neighbour = neighbour_ids >= 0
    labels = label_components(
        len(week),
        np.tile(cell_ids, len(_NEIGHBOUR_OFFSETS))[has_neighbour],
        neighbour_ids[has_neighbour],
    )
    week = week.append_column("region_lat", week["cell_lat"].take(labels))
    return week.append_column("region_lon", week["cell_lon"].take(labels))
