"""Isotonic regression to make cumulative series non-decreasing."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.columns import LOCATION_KEY
from panelkit.operators.series import collect_case_series


def repair_totals(documents: DataFrame) -> DataFrame:
    """Return each location's positive totals with their least-squares non-decreasing fit.

    Only series that decrease are sent to the Python UDF; the rest are already monotonic.
    """
    totals = F.col("points.total_confirmed")
    non_monotonic_totals = F.when(totals != F.sort_array(totals), totals)
    isotonic_fit = F.arrow_udf(_fit_isotonic_batch, "array<double>")(
        non_monotonic_totals
    )
    fit = F.coalesce(isotonic_fit, totals.cast("array<double>"))
    series = collect_case_series(documents).withColumn("fit", fit)

    exploded = series.select("*", F.posexplode("points").alias("index", "point"))
    repaired = F.get("fit", "index")
    previous = F.coalesce(F.get("fit", F.col("index") - 1), F.lit(0.0))
    return exploded.select(
        *LOCATION_KEY,
        "point.*",
        repaired.alias("repaired_total"),
        (repaired - previous).alias("repaired_new"),
    )


def pool_adjacent_violators(values: Sequence[int]) -> list[float]:
    """Fit an isotonic regression by merging adjacent blocks until their means are non-decreasing."""
    blocks: list[tuple[int, int]] = []
    for total in values:
        size = 1
        # Cross-multiplying keeps the comparison of means exact.
        while blocks and blocks[-1][0] * size > total * blocks[-1][1]:
            left_total, left_size = blocks.pop()
            total, size = total + left_total, size + left_size
        blocks.append((total, size))
    return [total / size for total, size in blocks for _ in range(size)]


def _fit_isotonic_batch(series: pa.Array) -> pa.Array:
    fits = [
        (
            pool_adjacent_violators(totals.values.to_numpy().tolist())
            if totals.is_valid
            else None
        )
        for totals in series
    ]
    return pa.array(fits, pa.list_(pa.float64()))
