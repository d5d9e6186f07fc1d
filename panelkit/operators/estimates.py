"""Mergeable sketches, approximate quantiles and deterministic sampling for large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.columns import DATE, LOCATION_KEY, RAW_LOCATION_COLUMNS
from panelkit.functions.dates import week_start
from panelkit.operators.cleanse import with_file_date
from panelkit.operators.lookups import join_lookup
from panelkit.operators.rows import with_global_row_number
from panelkit.operators.series import filter_positive_totals

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The grains of a cube over country and week, indexed by grouping id.
_GRAINS = ["country_week", "country", "week", "all"]


def build_place_sketches(reports: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of raw locations per raw country and week."""
    dated_reports = with_file_date(reports.dropna(subset="country_region")).dropna(
        subset=DATE
    )
    location_hash = F.xxhash64(F.isnull("province_state"), *RAW_LOCATION_COLUMNS)
    return dated_reports.groupBy(
        "country_region", week_start(F.col(DATE)).alias("week_start")
    ).agg(
        F.count("*").alias("report_rows"),
        F.hll_sketch_agg(location_hash, SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_places(sketches: DataFrame) -> DataFrame:
    """Estimate distinct location counts by country and week, by each alone, and overall.

    Sketches from any number of runs can be merged without double-counting locations.
    """
    cube = sketches.cube("country_region", "week_start").agg(
        F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
        F.sum("report_rows").alias("report_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("places"),
    )
    return cube.select("grain", "country_region", "week_start", "report_rows", "places")


def estimate_increment_quantiles(documents: DataFrame) -> DataFrame:
    """Compute daily approximate quantiles and the exact maximum of new cases for locations with cases."""
    estimates = F.percentile_approx(
        "new_confirmed", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_positive_totals(documents)
        .groupBy(DATE)
        .agg(
            F.count("*").alias("places"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("new_confirmed").alias("max_new"),
        )
    )


def sample_series(documents: DataFrame, one_in: int = 20, seed: int = 42) -> DataFrame:
    """Sample complete series, stratified by country: one in ``one_in`` states, and at least one.

    ``weight`` is the number of states each sampled state represents. States are selected in seeded
    hash order, so the sample is independent of row order and partitioning. Row numbers are global,
    which lets a large country span many tasks. Documents are then filtered by a per-country cutoff:
    the sort key of the last sampled state.
    """
    sort_key = F.struct(F.xxhash64(F.lit(seed), "country", "state"), "state")
    locations = with_global_row_number(
        documents.select(*LOCATION_KEY).distinct(), ["country", sort_key]
    )
    sample_size = F.ceil(F.count("*") / one_in)
    last_sampled = locations.groupBy("country").agg(
        (F.min("row_no") + sample_size - 1).alias("row_no"),
        (F.count("*") / sample_size).alias("weight"),
    )
    cutoffs = locations.join(last_sampled, ["country", "row_no"]).withColumn(
        "cut", sort_key
    )
    joined = join_lookup(
        documents, cutoffs.select("country", "cut", "weight"), ["country"]
    )
    return joined.filter(sort_key <= F.col("cut")).select(*documents.columns, "weight")
