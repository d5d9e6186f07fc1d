"""Feed parsing, filters and aggregations for the dashboard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.columns import DATE, LOCATION_KEY, COORDINATE_COLUMNS
from panelkit.functions.dates import (
    format_iso_date,
    month_start,
    parse_iso_date,
    week_start,
)
from panelkit.functions.numbers import (
    parse_feed_count,
    parse_leading_number,
    percent_label,
    percent_of,
    rate_per,
    sum_or_zero,
)
from panelkit.operators.documents import camel_case
from panelkit.operators.rows import (
    top_n_rows,
    with_global_row_number,
    with_pushdown_barrier,
)
from panelkit.storage.scratch import prepare_lookup

# Maps each count column to its source column in the feed.
FEED_COUNTS = {
    "new_cases": "daily_new_cases",
    "total_cases": "running_total_cases",
    "new_deaths": "daily_new_deaths",
    "total_deaths": "running_total_deaths",
    "population": "country_population_2018",
}
NEW_COUNTS = ("new_cases", "new_deaths")
LISTING_ROWS = 25


@dataclass(frozen=True)
class FilterSelection:
    """The user's date, country and state filters. An unset filter matches all records."""

    dates: tuple[date, date] | None = None
    countries: Sequence[str] | None = None
    states: Sequence[str] | None = None
    except_states: Sequence[str] = ()

    def passes(self, ignoring: str | None = None) -> Column:
        """Build a predicate that requires every filter except those on dimension ``ignoring``."""
        filters = [("state", ~F.col("state").isin(*self.except_states))]
        if self.dates is not None:
            filters.append(("date", F.col(DATE).between(*self.dates)))
        if self.countries is not None:
            filters.append(("country", F.col("country").isin(*self.countries)))
        if self.states is not None:
            filters.append(("state", F.col("state").isin(*self.states)))
        return reduce(
            and_,
            [predicate for dimension, predicate in filters if dimension != ignoring],
            F.lit(True),
        )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse the all-string feed into typed records, adding the month start and week start (Sunday)."""
    return with_pushdown_barrier(
        feed, DATE, parse_iso_date(F.col("report_date"))
    ).select(
        DATE,
        month_start(F.col(DATE)).alias("month_start"),
        week_start(F.col(DATE)).alias("week_start"),
        F.coalesce("country_or_region", F.lit("")).alias("country"),
        F.coalesce("province_or_state", F.lit("")).alias("state"),
        *[parse_leading_number(F.col(name)).alias(name) for name in COORDINATE_COLUMNS],
        *[
            parse_feed_count(F.col(source)).alias(name)
            for name, source in FEED_COUNTS.items()
        ],
    )


def filter_valid_dates(records: DataFrame) -> DataFrame:
    """Return the records that have a valid date."""
    return records.filter(F.col(DATE).isNotNull())


def new_count_sums() -> list[Column]:
    """Return sum expressions for new cases and deaths, treating invalid values as 0."""
    return [sum_or_zero(name).alias(name) for name in NEW_COUNTS]


def aggregate_new_counts(records: DataFrame, *keys: str) -> DataFrame:
    """Count records with a valid date and sum their new cases and deaths, grouped by ``keys``."""
    return (
        filter_valid_dates(records)
        .groupBy(*keys)
        .agg(F.count("*").alias("feed_rows"), *new_count_sums())
    )


def slice_records(
    records: DataFrame, selections: Mapping[str, FilterSelection]
) -> DataFrame:
    """Emit each record once per matching selection, tagged with ``slice_name``, in a single scan."""
    predicates = {name: selection.passes() for name, selection in selections.items()}
    slice_names = F.array(
        *[F.when(predicate, name) for name, predicate in predicates.items()]
    )
    matched = records.filter(reduce(or_, predicates.values()))
    return matched.select(F.explode(slice_names).alias("slice_name"), "*").dropna(
        subset="slice_name"
    )


def compute_linked_facets(records: DataFrame, selection: FilterSelection) -> DataFrame:
    """Compute totals for every value of each dimension, filtered by the other two dimensions.

    This supports cross-filtered charts, where a chart's own selection highlights rather than filters.
    """
    iso_date = format_iso_date(F.col(DATE))
    dimensions = {
        "date": iso_date,
        "country": F.col("country"),
        "state": F.col("state"),
    }
    facets = [
        F.struct(
            F.lit(facet).alias("facet"),
            value.alias("facet_value"),
            selection.passes(ignoring=facet).alias("passes"),
        )
        for facet, value in dimensions.items()
    ]
    exploded = filter_valid_dates(records).select(
        F.inline(F.array(*facets)), *NEW_COUNTS
    )
    return exploded.groupBy("facet", "facet_value").agg(
        F.count_if("passes").alias("matching_rows"),
        *[
            sum_or_zero(F.when(F.col("passes"), F.col(name))).alias(name)
            for name in NEW_COUNTS
        ],
    )


def get_latest_records(records: DataFrame, count: int = LISTING_ROWS) -> DataFrame:
    """Select the latest ``count`` records by date, then number and sort them by total cases."""
    by_cases = F.desc_nulls_last("total_cases")
    tie_breakers = map(
        F.desc_nulls_last, ("new_cases", "new_deaths", "total_deaths", "population")
    )
    newest_first = [F.desc(DATE), by_cases, "country", "state", *tie_breakers]
    latest = filter_valid_dates(records).orderBy(*newest_first).limit(count)
    return top_n_rows(latest, [by_cases, *newest_first], count).orderBy("row_no")


def build_listing(records: DataFrame, count: int = LISTING_ROWS) -> DataFrame:
    """Return `get_latest_records` with dashboard column names and cases as a percent of population."""
    percent = percent_of(F.col("total_cases"), F.col("population"))
    return get_latest_records(records, count).select(
        F.col("row_no").alias("rowNo"),
        format_iso_date(F.col(DATE)).alias("Date"),
        F.col("country").alias("countryOrRegion"),
        F.col("state").alias("provinceOrState"),
        *[F.col(name).alias(camel_case(name)) for name in FEED_COUNTS],
        percent_label(percent).alias("percentOfPopulation"),
    )


def aggregate_weekly_by_country(records: DataFrame) -> DataFrame:
    """Sum new cases and deaths per country and week, with the week-over-week change in cases."""
    # A 7-bit mask counts each week's distinct days without a second shuffle.
    weekday_mask = F.bit_or(F.expr(f"shiftleft(1, weekday({DATE}))"))
    weekly = (
        filter_valid_dates(records)
        .groupBy("country", "week_start")
        .agg(
            F.bit_count(weekday_mask).cast("bigint").alias("days_covered"),
            *new_count_sums(),
        )
    )
    country_window = Window.partitionBy("country").orderBy(F.unix_date("week_start"))
    previous_week_window = country_window.rangeBetween(-7, -7)
    weekly = weekly.withColumn(
        "previous_new_cases", F.first("new_cases").over(previous_week_window)
    )
    previous = F.col("previous_new_cases")
    change = F.col("new_cases") - previous
    return weekly.withColumn("change_percent", rate_per(change, previous, 100))


def aggregate_monthly_by_place(records: DataFrame) -> DataFrame:
    """Compute new cases and deaths, the peak day and the closing total per location and month."""
    cases = F.col("new_cases")
    total = F.col("total_cases")
    day = F.unix_date(DATE)
    peak_sort_key = F.when(cases.isNotNull(), F.struct(cases, -day))
    closing_sort_key = F.when(total.isNotNull(), F.struct(day, total))
    return (
        filter_valid_dates(records)
        .groupBy("country", "state", "month_start")
        .agg(
            *new_count_sums(),
            F.max(cases).alias("peak_new_cases"),
            F.max_by(DATE, peak_sort_key).alias("peak_date"),
            F.max_by(total, closing_sort_key).alias("closing_total_cases"),
        )
    )


def rank_countries(records: DataFrame) -> DataFrame:
    """Rank countries by the sum of their locations' latest totals as a percent of population.

    Ties share a rank, and countries without a population get a null rank.
    """
    locations = (
        filter_valid_dates(records)
        .dropna(subset="total_cases")
        .groupBy(*LOCATION_KEY)
        .agg(
            F.max(F.struct(DATE, "total_cases"))["total_cases"].alias("total_cases"),
            F.max("population").alias("population"),
        )
    )
    countries = locations.groupBy("country").agg(
        F.count("*").alias("places"),
        F.sum("total_cases").alias("total_cases"),
        F.max("population").alias("population"),
    )
    population = F.col("population")
    percent = F.when(population > 0, percent_of(F.col("total_cases"), population))
    countries = countries.withColumn("population_percent", percent)

    numbered = with_global_row_number(
        countries, [F.desc_nulls_last("population_percent"), "country"]
    )
    ranks = numbered.groupBy("population_percent").agg(
        F.min("row_no").cast("int").alias("country_rank")
    )
    ranked = numbered.join(prepare_lookup(ranks), "population_percent", "left")
    return ranked.select(*countries.columns, "country_rank")


def aggregate_sliding_windows(records: DataFrame, days: int = 7) -> DataFrame:
    """Sum new cases and deaths per country over sliding windows of ``days`` ending on ``window_end``.

    Also supports streaming input. Windows are date-based, so time zones do not affect them.
    """
    window_ends = F.explode(
        F.array(*[F.date_add(DATE, offset) for offset in range(days)])
    )
    return aggregate_new_counts(
        records.withColumn("window_end", window_ends), "country", "window_end"
    )
