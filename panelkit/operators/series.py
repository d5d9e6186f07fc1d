"""Time series metrics computed per location from the published documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelkit.columns import DATE, PANEL_KEY, LOCATION_KEY
from panelkit.functions.arrays import median_of_sorted
from panelkit.functions.numbers import rate_per
from panelkit.operators.population import with_population
from panelkit.operators.rows import with_pushdown_barrier

ALERT_THRESHOLDS = (100, 1_000, 10_000)
# Relative infectivity of a case 1 to 9 days after it is reported.
INFECTIVITY = (1, 2, 3, 4, 5, 4, 3, 2, 1)


def day_range_window(days_before: int, days_after: int) -> WindowSpec:
    """Return a per-location window bounded by calendar days rather than row count."""
    return (
        Window.partitionBy(*LOCATION_KEY)
        .orderBy(F.unix_date(DATE))
        .rangeBetween(-days_before, days_after)
    )


def filter_positive_totals(documents: DataFrame) -> DataFrame:
    """Keep documents with a positive total, since 0 may just indicate a missing report."""
    return documents.filter(F.col("total_confirmed") > 0)


def collect_case_series(documents: DataFrame) -> DataFrame:
    """Collect each location's dates and positive totals into a ``points`` array sorted by date.

    The partition count is fixed because downstream processing is compute-heavy relative to the
    data size, and adaptive query execution would coalesce it into too few tasks.
    """
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    points = F.sort_array(F.collect_list(F.struct(DATE, "total_confirmed")))
    grouped = (
        filter_positive_totals(documents)
        .repartition(num_partitions, *LOCATION_KEY)
        .groupBy(*LOCATION_KEY)
    )
    return grouped.agg(points.alias("points"))


def lagged_running_maxima(age_days: Column, lags: Sequence[int]) -> Column:
    """Build an aggregate returning a location's running maximum total at each lag, in days.

    ``age_days`` is each document's age. The running maximum is floored at 0 and ignores dips
    caused by missing reports.
    """
    maxima = [F.max(F.when(age_days >= lag, F.col("total_confirmed"))) for lag in lags]
    return F.array(*[F.greatest(maximum, F.lit(0)) for maximum in maxima]).cast(
        "array<bigint>"
    )


def compute_rolling_weekly_cases(
    documents: DataFrame, populations: DataFrame
) -> DataFrame:
    """Compute trailing 7-day new cases, their daily average and the rate per 100,000 residents."""
    week_window = day_range_window(6, 0)
    weekly = documents.select(
        *PANEL_KEY,
        F.count("*").over(week_window).alias("days_present"),
        F.sum("new_confirmed").over(week_window).alias("week_cases"),
    )
    week_cases = F.col("week_cases")
    return with_population(weekly, populations).select(
        *weekly.columns,
        (week_cases / 7).alias("daily_average"),
        rate_per(week_cases, F.col("population"), 100_000).alias("per_100k"),
    )


def detect_anomalies(
    documents: DataFrame,
    radius_days: int = 7,
    min_observations: int = 7,
    min_score: float = 6.0,
) -> DataFrame:
    """Detect outlier increments using a rolling median and median absolute deviation (MAD).

    Medians prevent a backlog spike from masking itself by inflating the spread estimate.
    """
    window_values = F.collect_list("new_confirmed").over(
        day_range_window(radius_days, radius_days)
    )
    df = documents.select(*PANEL_KEY, "new_confirmed", window_values.alias("nearby"))
    df = df.filter(F.size("nearby") >= min_observations)
    df = with_pushdown_barrier(df, "nearby", F.sort_array("nearby"))
    df = df.withColumn("median_new", median_of_sorted(F.col("nearby")))

    # abs(score) never exceeds abs(residual), so filtering first skips the MAD for most rows.
    residual = F.col("new_confirmed") - F.col("median_new")
    deviations = F.sort_array(
        F.transform("nearby", lambda x: F.abs(x - F.col("median_new")))
    )
    df = with_pushdown_barrier(
        df.filter(F.abs(residual) > min_score), "deviations", deviations
    )
    df = df.withColumn("median_deviation", median_of_sorted(F.col("deviations")))
    df = df.withColumn("score", residual / (F.col("median_deviation") + 1))
    return df.filter(F.abs("score") > min_score).drop("nearby", "deviations")


def estimate_reproduction_number(
    documents: DataFrame, weights: Sequence[float] = INFECTIVITY
) -> DataFrame:
    """Estimate the reproduction number as trailing 7-day cases divided by infection pressure.

    Daily cases are the increase in the running maximum total, and infection pressure is the
    weighted mean of the cases 1, 2, ... days earlier. Both weekly sums reduce to differences of
    running maxima, so missing dates need no gap filling.
    """
    location_window = Window.partitionBy(*LOCATION_KEY).orderBy("day")
    max_total = F.max(F.col("total_confirmed").cast("bigint"))
    lag_windows = [
        location_window.rangeBetween(Window.unboundedPreceding, -lag)
        for lag in range(len(weights) + 8)
    ]
    maxima = F.array(
        *[F.greatest(max_total.over(window), F.lit(0)) for window in lag_windows]
    ).alias("level")
    df = documents.withColumn("day", F.unix_date(DATE)).select(*PANEL_KEY, maxima)

    week_cases, *lagged_cases = (
        df.level[lag] - df.level[lag + 7] for lag in range(len(weights) + 1)
    )
    pressure = sum(
        weight * cases for weight, cases in zip(weights, lagged_cases)
    ) / sum(weights)
    df = df.select(
        *PANEL_KEY, week_cases.alias("week_cases"), pressure.alias("week_pressure")
    )
    reproduction_number = F.try_divide("week_cases", "week_pressure")
    return df.filter(F.col("week_pressure") > 0).withColumn(
        "reproduction_number", reproduction_number
    )


def explode_reached_thresholds(
    documents: DataFrame, thresholds: Sequence[int] = ALERT_THRESHOLDS
) -> DataFrame:
    """Explode each document into one row per ``threshold`` that its total meets or exceeds."""
    candidates = documents.withColumn("threshold", F.explode(F.lit(list(thresholds))))
    return candidates.filter(F.col("total_confirmed") >= F.col("threshold"))
