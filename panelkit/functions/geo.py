"""Coordinate validation and one-degree grid binning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_in_coordinate_range(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def is_usable_point(latitude: Column, longitude: Column) -> Column:
    """Check whether the point is in range and not (0, 0), the feeds' placeholder for "unknown"."""
    return is_in_coordinate_range(latitude, longitude) & (
        (latitude != 0) | (longitude != 0)
    )


def grid_cell(latitude: Column, longitude: Column) -> tuple[Column, Column]:
    """Return ``cell_lat`` and ``cell_lon``, the south-west corner of the point's grid cell.

    Latitude 90 is clamped to the top row and longitude 180 wraps to -180, giving 180 x 360 cells.
    """
    return (
        F.least(F.floor(latitude), F.lit(89)).cast("int").alias("cell_lat"),
        F.when(longitude == 180, -180)
        .otherwise(F.floor(longitude))
        .cast("int")
        .alias("cell_lon"),
    )
