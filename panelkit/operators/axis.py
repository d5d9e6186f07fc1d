"""Date axis helpers and densification of sparse series.

An axis is a date spine stored as a sorted array. Its length is bounded by the date range regardless
of row count, so any expression can reference it and no join is needed to pair series with dates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelkit.columns import DATE, LOCATION_KEY
from panelkit.functions.arrays import array_literal


def date_ordered_window(keys: Sequence[str] = LOCATION_KEY) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy(DATE)


def date_axis(df: DataFrame) -> Column:
    """Return the sorted array of distinct dates as a scalar subquery."""
    return _distinct_dates(df).scalar()


def report_dates(df: DataFrame) -> list[date]:
    """Collect the dates of `date_axis` into a list, for jobs that plan their work by date."""
    return _distinct_dates(df).first()[0]


def latest_date(df: DataFrame) -> Column:
    """Return the latest date as a scalar subquery."""
    return df.agg(F.max(DATE)).scalar()


def axis_from_dates(dates: Iterable[date]) -> Column:
    """Build an axis from the given dates as a sorted array literal."""
    return array_literal(sorted(dates), "date")


def with_axis_position(df: DataFrame, axis: Column) -> DataFrame:
    """Add the 1-based ``position`` of each row's date on the axis."""
    return df.withColumn("position", F.array_position(axis, F.col(DATE)).cast("int"))


def densify_over_axis(
    df: DataFrame,
    axis: Column,
    keys: Sequence[str] = LOCATION_KEY,
    lagged: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series and axis date. Added rows have null values and ``reported`` false.

    ``df`` must have at most one row per series and date, and every date must be on the axis. Each
    ``lagged`` column also produces ``previous_<name>``, its value on the previous axis date.

    Each row is exploded to cover the gap after it, and the first row also covers the leading gap.
    Only the sparse rows are shuffled and sorted; the dense output is streamed, partitioned by series.
    """
    window = date_ordered_window(keys)
    position = F.col("position")
    neighbour_columns = {
        f"_before_{name}": F.lag(name).over(window) for name in ("position", *lagged)
    }
    neighbour_columns["_after_position"] = F.lead(position).over(window)
    with_neighbours = with_axis_position(df, axis).withColumns(neighbour_columns)

    start = F.when(F.isnull("_before_position"), 1).otherwise(position)
    end = F.coalesce(F.col("_after_position") - 1, F.size(axis))
    exploded = with_neighbours.withColumn("_cell", F.explode(F.sequence(start, end)))

    is_reported = F.col("_cell") == position
    follows_current_row = F.col("_cell") == position + 1
    follows_previous_row = F.col("_cell") == F.col("_before_position") + 1
    value_columns = [name for name in df.columns if name not in (*keys, DATE)]
    return exploded.select(
        *keys,
        F.element_at(axis, F.col("_cell")).alias(DATE),
        *[F.when(is_reported, F.col(name)).alias(name) for name in value_columns],
        is_reported.alias("reported"),
        *[
            F.when(follows_current_row, F.col(name))
            .when(follows_previous_row, F.col(f"_before_{name}"))
            .alias(f"previous_{name}")
            for name in lagged
        ],
    )


def _distinct_dates(df: DataFrame) -> DataFrame:
    """Aggregate the distinct dates into a sorted array, shuffling only one small set per task."""
    return df.agg(F.sort_array(F.collect_set(DATE)))
