"""Rollups of published documents by country, census area and period, plus daily rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.columns import COUNTS, DATE, INCREMENTS, LOCATION_KEY
from panelkit.functions.dates import month_start, week_start
from panelkit.functions.numbers import percent_of, rate_per
from panelkit.operators.population import build_state_dimension
from panelkit.storage.scratch import prepare_lookup

TOP_PLACES = 25
OUTBREAK_THRESHOLD = 100


def country_totals(documents: DataFrame) -> DataFrame:
    """Sum the six count columns by country and date, with the location count as ``places``."""
    sums = [F.sum(name).alias(name) for name in COUNTS]
    return documents.groupBy("country", DATE).agg(F.count("*").alias("places"), *sums)


def rollup_country_and_world(documents: DataFrame) -> DataFrame:
    """Return `country_totals` plus world totals (null country), distinguished by ``geo_level``."""
    sum_cols = ("places", *COUNTS)
    geo_level = F.when(F.grouping("country") == 1, "world").otherwise("country")
    grouped = country_totals(documents).groupingSets(
        [["country", DATE], [DATE]], "country", DATE
    )
    totals = grouped.agg(
        geo_level.alias("geo_level"), *[F.sum(name).alias(name) for name in sum_cols]
    )
    return totals.select("geo_level", "country", DATE, *sum_cols)


def with_summary_metrics(df: DataFrame) -> DataFrame:
    """Add ``active`` cases and ``fatality_percent``, deaths as a percentage of confirmed cases."""
    confirmed = F.col("total_confirmed")
    deaths = F.col("total_deaths")
    return df.withColumns(
        {
            "active": confirmed - deaths - F.col("total_recovered"),
            "fatality_percent": rate_per(deaths, confirmed, 100),
        }
    )


def build_dashboard_tiles(documents: DataFrame) -> DataFrame:
    """Compute the saved dashboards' metrics per ``period``, for each country and the world.

    Periods are day, week (starting Sunday), month and full history (``to_date``, with a null
    start). Increments are summed over a period; totals and ``places`` come from its last date.
    """
    period_starts = {
        "day": F.col(DATE),
        "week": week_start(F.col(DATE)),
        "month": month_start(F.col(DATE)),
        "to_date": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    daily_totals = rollup_country_and_world(documents).select(
        "*", F.inline(F.array(*periods))
    )
    tiles = daily_totals.groupBy("geo_level", "country", "period", "period_start").agg(
        F.max(DATE).alias("as_of_date"),
        F.count("*").alias("report_dates"),
        *[
            (F.sum(name) if name in INCREMENTS else F.max_by(name, DATE)).alias(name)
            for name in ("places", *COUNTS)
        ],
        F.max("new_confirmed").alias("peak_new_confirmed"),
    )
    return with_summary_metrics(tiles)


def aggregate_by_census_area(documents: DataFrame, census: DataFrame) -> DataFrame:
    """Sum cases, deaths and population by date for each census division and region."""
    states = (
        build_state_dimension(census)
        .filter(F.col("population") > 0)
        .select(
            F.col("area_name").alias("state"),
            "region_code",
            "division_code",
            "population",
        )
    )
    division_keys = ["region_code", "division_code", DATE]
    sum_cols = ("total_confirmed", "total_deaths", "population")
    geo_level = F.when(F.grouping("division_code") == 1, "region").otherwise("division")
    area_totals = (
        documents.join(prepare_lookup(states), "state")
        .groupingSets([division_keys, ["region_code", DATE]], *division_keys)
        .agg(
            geo_level.alias("geo_level"),
            F.count("*").alias("places"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )
    percent = percent_of(F.col("total_confirmed"), F.col("population")).alias(
        "population_percent"
    )
    return area_totals.select("geo_level", *division_keys, "places", *sum_cols, percent)


def rank_top_places(documents: DataFrame, n: int = TOP_PLACES) -> DataFrame:
    """Return each date's top ``n`` locations by new cases, with their share of the daily increase.

    The ranking has its own window so that Spark can limit each task to ``n`` rows per date before
    the shuffle. Computing the sum in the same window would send all of a date's rows to one task.
    """
    with_new_cases = documents.filter(F.col("new_confirmed") > 0)
    rank_window = Window.partitionBy(DATE).orderBy(
        F.desc("new_confirmed"), "country", "state"
    )
    ranked = with_new_cases.withColumn("place_rank", F.row_number().over(rank_window))
    top_locations = ranked.filter(F.col("place_rank") <= n)
    daily_increases = with_new_cases.groupBy(DATE).agg(
        F.sum("new_confirmed").alias("increase")
    )
    share = rate_per(F.col("new_confirmed"), F.col("increase"), 100).alias(
        "share_percent"
    )
    return top_locations.join(daily_increases, DATE).select(
        DATE, "place_rank", *LOCATION_KEY, "new_confirmed", "total_confirmed", share
    )


def align_outbreak_curves(
    documents: DataFrame, threshold: int = OUTBREAK_THRESHOLD
) -> DataFrame:
    """Index each country's totals by ``day_no``, days since first reaching ``threshold`` cases."""
    start_candidate = F.when(
        F.col("total_confirmed") >= threshold, F.struct(DATE, "total_confirmed")
    )
    outbreak_start = F.min(start_candidate).over(Window.partitionBy("country"))
    daily_totals = country_totals(documents).withColumn("start", outbreak_start)
    return daily_totals.filter(F.col(DATE) >= F.col("start")[DATE]).select(
        "country",
        F.datediff(DATE, F.col("start")[DATE]).alias("day_no"),
        DATE,
        "total_confirmed",
        "total_deaths",
        F.try_divide("total_confirmed", "start.total_confirmed").alias(
            "growth_multiple"
        ),
    )
