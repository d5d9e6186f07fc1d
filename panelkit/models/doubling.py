"""Compute doubling times for cumulative case counts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.columns import DATE, LOCATION_KEY
from panelkit.operators.series import collect_case_series


def compute_doubling_times(documents: DataFrame) -> DataFrame:
    """For each positive total, find the latest earlier date on which it was at most half as large.

    Totals are not monotonic, so a join or window would have to compare every pair of dates for a
    location. A single pass over each location's series avoids that.
    """
    half_indices_udf = F.arrow_udf(_find_half_indices_batch, "array<int>")
    series = collect_case_series(documents).withColumn(
        "halves", half_indices_udf("points.total_confirmed")
    )
    exploded = series.select("*", F.posexplode("points").alias("index", "point"))
    half_point = F.get("points", F.get("halves", "index"))
    return exploded.select(
        *LOCATION_KEY,
        "point.*",
        half_point[DATE].alias("half_date"),
        half_point["total_confirmed"].alias("half_total"),
        F.datediff(F.col("point")[DATE], half_point[DATE]).alias("doubling_days"),
    )


def find_last_half_indices(totals: Sequence[int]) -> list[int | None]:
    """For each total, return the index of the last earlier total at most half as large, or None."""
    # Monotonic stack: a total can be discarded once a later one is less than or equal to it.
    stack_totals = []
    stack_indices = []
    half_indices = []
    for index, total in enumerate(totals):
        n_candidates = bisect_right(stack_totals, total // 2)
        half_indices.append(stack_indices[n_candidates - 1] if n_candidates else None)
        insert_pos = bisect_left(stack_totals, total)
        stack_totals[insert_pos:], stack_indices[insert_pos:] = [total], [index]
    return half_indices


def _find_half_indices_batch(series: pa.Array) -> pa.Array:
    half_indices = [
        find_last_half_indices(totals.values.to_numpy().tolist()) for totals in series
    ]
    return pa.array(half_indices, pa.list_(pa.int32()))
