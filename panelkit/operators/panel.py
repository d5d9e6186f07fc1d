"""Build a panel from clean reports: aggregate daily totals, fill gaps and derive increments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.columns import (
    COUNTS,
    DATE,
    MEASURES,
    PANEL_KEY,
    LOCATION_KEY,
    REJECT_COLUMNS,
)
from panelkit.functions.numbers import sum_or_zero
from panelkit.operators.axis import (
    date_ordered_window,
    date_axis,
    latest_date,
    densify_over_axis,
)
from panelkit.operators.cleanse import (
    fill_missing_counts,
    with_location,
    with_reject_reason,
)
from panelkit.operators.grouping import aggregate_within_partitions, partition_by
from panelkit.operators.rows import repeat_rows
from panelkit.sources.aliases import Aliases
from panelkit.storage.scratch import materialize, materialize_with_count

PREVIOUS_COLUMNS = tuple(f"previous_{measure}" for measure in MEASURES)


def measure_sums() -> list[Column]:
    """Return aggregate expressions for each measure's 64-bit sum and the ``report_rows`` count."""
    sums = [sum_or_zero(measure).alias(measure) for measure in MEASURES]
    return [*sums, F.count("*").alias("report_rows")]


def aggregate_daily_totals(
    clean_reports: DataFrame, keys: Sequence[str] = LOCATION_KEY
) -> DataFrame:
    """Sum measures by ``keys`` and date, across counties, feeds, spellings and duplicate rows."""

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, DATE).agg(*measure_sums())

    # Reports are already per county, so aggregating at that grain barely reduces the row count.
    return (
        aggregate_within_partitions(clean_reports, keys, sum_measures)
        if "county" in keys
        else sum_measures(clean_reports)
    )


def validate_and_aggregate(
    reports: DataFrame,
    aliases: Aliases,
    extra_aggs: Sequence[Column] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Validate raw reports and compute daily totals, with additional ``keys`` and ``extra_aggs``.

    Invalid rows are grouped separately, with the row and its rejection reason in ``reject``.
    """
    reject = F.when(F.isnotnull("reason"), F.struct(*REJECT_COLUMNS))
    validated = with_location(
        with_reject_reason(reports).withColumn("reject", reject), aliases
    )
    return validated.groupBy(*keys, *PANEL_KEY, "reject").agg(
        *measure_sums(), *extra_aggs
    )


def split_totals_and_rejects(
    reports: DataFrame, aliases: Aliases, extra_aggs: Sequence[Column] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return valid totals and rejects from one materialized pass of `validate_and_aggregate`."""
    aggregated = materialize(validate_and_aggregate(reports, aliases, extra_aggs))
    rejects = aggregated.filter(F.isnotnull("reject")).select("reject.*", "report_rows")
    return aggregated.filter(F.isnull("reject")).drop("reject"), repeat_rows(
        rejects, "report_rows"
    )


def build_place_date_grid(clean_reports: DataFrame) -> DataFrame:
    """Return the keys of the dense panel: every combination of location and report date."""
    locations_and_dates = clean_reports.groupingSets(
        [LOCATION_KEY, [DATE]], *LOCATION_KEY, DATE
    )
    distinct_keys = materialize(
        locations_and_dates.agg((F.grouping(DATE) == 1).alias("is_place"))
    )
    return distinct_keys.filter("is_place").select(
        *LOCATION_KEY, F.explode(date_axis(distinct_keys)).alias(DATE)
    )


def densify_with_previous(
    totals: DataFrame, keys: Sequence[str] = LOCATION_KEY, axis: Column | None = None
) -> DataFrame:
    """Like `densify`, but add each measure lagged by one report date as ``previous_<measure>``."""
    totals = totals.select(*keys, DATE, *MEASURES)
    if axis is None:
        totals, row_count = materialize_with_count(totals)
        axis = date_axis(totals)
        totals = partition_by(totals, keys, row_count)
    dense_panel = densify_over_axis(totals, axis, keys, lagged=MEASURES)
    return fill_missing_counts(dense_panel, (*MEASURES, *PREVIOUS_COLUMNS))


def densify(
    totals: DataFrame, keys: Sequence[str] = LOCATION_KEY, axis: Column | None = None
) -> DataFrame:
    """Return one row per series and report date, zero-filled where ``reported`` is false.

    Report dates are the distinct dates in ``totals``, not all calendar dates. Finding them takes
    an extra pass, so the totals are materialized unless the caller provides ``axis``.
    """
    return densify_with_previous(totals, keys, axis).drop(*PREVIOUS_COLUMNS)


def with_increments(df: DataFrame) -> DataFrame:
    """Replace each measure and its lagged value with ``total_<measure>`` and ``new_<measure>``."""
    count_cols = []
    for measure, previous in zip(MEASURES, PREVIOUS_COLUMNS):
        count_cols.append(F.col(measure).alias(f"total_{measure}"))
        count_cols.append((F.col(measure) - F.col(previous)).alias(f"new_{measure}"))
    return df.select("*", *count_cols).drop(*MEASURES, *PREVIOUS_COLUMNS)


def build_delta_panel(
    totals: DataFrame, keys: Sequence[str] = LOCATION_KEY, axis: Column | None = None
) -> DataFrame:
    """Compute totals and increments for every series on every report date.

    A missing report counts as a total of 0, so totals of 5, missing, 7 give increments of 5, -5, 7.
    """
    return with_increments(densify_with_previous(totals, keys, axis)).select(
        *keys, DATE, *COUNTS
    )


def forward_fill_totals(totals: DataFrame) -> DataFrame:
    """Forward-fill each location's totals over calendar days until its next report.

    Each series runs from the location's first date to the latest date in the dataset.
    ``as_of_date`` is the date of the report a row was filled from.
    """
    totals = materialize(totals.select(*PANEL_KEY, *MEASURES))
    window = date_ordered_window()
    lag_cols = {
        name: F.lag(m, 1, 0).over(window) for m, name in zip(MEASURES, PREVIOUS_COLUMNS)
    }
    increments = with_increments(
        totals.withColumns({**lag_cols, "_next": F.lead(DATE).over(window)})
    )

    end_date = F.coalesce(F.date_sub("_next", 1), latest_date(totals))
    daily_panel = increments.withColumnRenamed(DATE, "as_of_date").withColumn(
        DATE, F.explode(F.sequence("as_of_date", end_date))
    )
    is_filled = F.col(DATE) > F.col("as_of_date")
    increment_cols = {
        f"new_{m}": F.when(is_filled, 0).otherwise(F.col(f"new_{m}")) for m in MEASURES
    }
    return daily_panel.withColumns(increment_cols).select(
        *PANEL_KEY, "as_of_date", *COUNTS
    )


def get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return each location's latest totals, active cases and reporting lag in days."""
    latest_totals = materialize(
        totals.groupBy(*LOCATION_KEY).agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.count("*").alias("report_dates"),
            *[F.max_by(measure, DATE).alias(measure) for measure in MEASURES],
        )
    )
    max_date = latest_totals.agg(F.max("last_date")).scalar()
    return latest_totals.select(
        "*",
        (F.col("confirmed") - F.col("deaths") - F.col("recovered")).alias("active"),
        F.datediff(max_date, "last_date").alias("days_behind"),
    )


def downcast_counts(
    df: DataFrame, count_cols: Sequence[str] = MEASURES, *, strict: bool = True
) -> DataFrame:
    """Cast count columns to 32-bit integers without wraparound.

    An out-of-range count raises an error. With ``strict=False`` it becomes null and sets the
    ``overflow`` flag instead.
    """
    int_cols = {name: F.col(name).try_cast("int") for name in count_cols}
    overflow_flags = F.array(
        *[F.col(name).isNotNull() & int_cols[name].isNull() for name in count_cols]
    )
    has_overflow = F.array_contains(overflow_flags, True)
    if strict:
        message = F.format_string(
            "a count does not fit 32 bits: %s", F.to_json(F.struct("*"))
        )
        df = df.filter(F.assert_true(~has_overflow, message).isNull())
    return df.withColumns({**int_cols, "overflow": has_overflow})
