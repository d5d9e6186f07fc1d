"""The CSV that the dashboard page reads, built from the daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.columns import DATE, LOCATION_KEY, COORDINATE_COLUMNS
from panelkit.functions.geo import is_usable_point
from panelkit.jobs.intake import build_validated_totals
from panelkit.operators.axis import date_axis
from panelkit.operators.dashboard import FEED_COUNTS
from panelkit.operators.panel import build_delta_panel
from panelkit.operators.population import get_state_populations, with_population
from panelkit.sinks.csv_files import write_csv
from panelkit.sinks.folders import check_no_path_overlap
from panelkit.sources.aliases import Aliases
from panelkit.sources.csv_tables import read_feed


def build_feed(
    reports: DataFrame,
    aliases: Aliases,
    census: DataFrame,
    target: str,
    quarantine: str | None = None,
    allow_empty: bool = False,
) -> None:
    """Overwrite ``target`` with the delta panel, enriched with coordinates and country population.

    Each location uses its latest valid coordinates. The census has no country data, so a
    country's population is the sum over its states in the panel.
    """
    check_no_path_overlap(reports.sparkSession, target, quarantine)
    point = F.when(
        is_usable_point(*map(F.col, COORDINATE_COLUMNS)), F.struct(*COORDINATE_COLUMNS)
    )
    totals = build_validated_totals(
        reports,
        aliases,
        quarantine,
        extra=[F.max(point).alias("point")],
        allow_empty=allow_empty,
    )

    latest_point = F.max_by("point", F.when(F.isnotnull("point"), F.col(DATE)))
    locations = totals.groupBy(*LOCATION_KEY).agg(latest_point.alias("point"))
    states = with_population(
        locations.select(*LOCATION_KEY), get_state_populations(census)
    )
    countries = states.groupBy("country").agg(F.sum("population").alias("population"))

    # Both sides are already partitioned and sorted by location, so the merge join needs no shuffle.
    panel = build_delta_panel(totals, axis=date_axis(totals)).join(
        locations.hint("merge"), list(LOCATION_KEY)
    )
    feed = with_population(panel, countries, key="country").select(
        F.col(DATE).alias("report_date"),
        F.col("country").alias("country_or_region"),
        F.col("state").alias("province_or_state"),
        "point.*",
        F.col("new_confirmed").alias("daily_new_cases"),
        F.col("total_confirmed").alias("running_total_cases"),
        F.col("new_deaths").alias("daily_new_deaths"),
        F.col("total_deaths").alias("running_total_deaths"),
        F.col("population").alias("country_population_2018"),
    )
    write_feed(feed, target)


def write_feed(feed: DataFrame, target: str) -> None:
    """Write rows with the ``dashboard_feed`` schema as CSV, using the dashboard's column names."""
    write_csv(feed.withColumnRenamed("report_date", "date"), target)


def read_built_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a feed written by `build_feed` and restore its original column types."""
    column_types = {
        "report_date": "date",
        **dict.fromkeys(COORDINATE_COLUMNS, "double"),
        **dict.fromkeys(FEED_COUNTS.values(), "bigint"),
    }
    raw_df = read_feed(spark, folder)
    typed_df = raw_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
    )
    return typed_df.fillna("")
