"""Handling of late-arriving and corrected files.

A delivery is the set of rows with the same ``file_path`` and ``received_at``. It fully replaces
any earlier delivery of that file. The current delivery is determined before validation, so even
one that contains only invalid rows supersedes the previous one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.columns import DATE, MEASURES, PANEL_KEY, LOCATION_KEY
from panelkit.functions.arrays import array_literal
from panelkit.functions.dates import date_filter
from panelkit.operators.axis import axis_from_dates
from panelkit.operators.cleanse import clean_report_rows
from panelkit.operators.lookups import join_lookup
from panelkit.sources.aliases import Aliases
from panelkit.storage.scratch import materialize

DELIVERY_KEYS = ["file_path", "received_at"]

_SIDES = ("old", "new")


def with_current_flag(reports: DataFrame) -> DataFrame:
    """Add a ``current`` flag marking rows from the latest delivery of each file.

    Uses an aggregate and a join because a window would shuffle an entire file to one task.
    """
    latest_deliveries = reports.groupBy("file_path").agg(
        F.max("received_at").alias("current")
    )
    joined = join_lookup(reports, latest_deliveries, ["file_path"])
    return joined.withColumn("current", F.col("current") == F.col("received_at"))


def filter_latest_deliveries(reports: DataFrame) -> DataFrame:
    """Keep only the rows from each file's latest delivery."""
    return with_current_flag(reports).filter("current").select(*reports.columns)


def build_change_feed(
    reports: DataFrame, revisions: DataFrame, aliases: Aliases
) -> DataFrame:
    """Compute the inserts, updates and deletes that ``revisions`` cause in the delta panel.

    Neither the old nor the new panel is built in full. One aggregation computes both sets of
    totals, and documents are generated only where they can differ: on dates that were changed,
    added or removed, on the next report date after each of those, and on every date of an added or
    removed location.
    """
    combined = reports.withColumn("old", F.lit(True)).unionByName(
        revisions, allowMissingColumns=True
    )
    combined = clean_report_rows(
        with_current_flag(combined).withColumnRenamed("current", "new"),
        aliases,
        strict=False,
    )
    totals = materialize(
        combined.groupBy(*PANEL_KEY).agg(*map(_conditional_sums, _SIDES))
    )
    axes = totals.agg(
        *[_collect_dates_where(F.isnotnull(side)) for side in _SIDES]
    ).first()

    locations = totals.groupBy(*LOCATION_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct(DATE, F.struct(*_SIDES)))).alias(
            "series"
        ),
        _collect_dates_where(~F.col("old").eqNullSafe(F.col("new"))).alias("adjusted"),
        *[(F.count(side) > 0).alias(f"in_{side}") for side in _SIDES],
    )
    changed_dates = F.array_union(
        "adjusted", axis_from_dates(set(axes[0]) ^ set(axes[1]))
    )
    next_dates = [
        F.transform(changed_dates, _make_next_date_lookup(axis)) for axis in axes
    ]
    candidate_dates = F.when(
        F.col("in_old") != F.col("in_new"), axis_from_dates({*axes[0], *axes[1]})
    )
    candidate_dates = candidate_dates.otherwise(
        F.array_distinct(F.array_compact(F.concat(changed_dates, *next_dates)))
    )
    pairs = locations.withColumn(DATE, F.explode(candidate_dates))
    pairs = pairs.select(
        *PANEL_KEY, F.inline(F.array(F.struct(*map(_document_counts, _SIDES, axes))))
    )

    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return pairs.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *PANEL_KEY,
        change_type.alias("change_type"),
        "new.*",
        F.col("old.total_confirmed").alias("old_total_confirmed"),
        F.col("old.new_confirmed").alias("old_new_confirmed"),
    )


def build_version_history(reports: DataFrame, aliases: Aliases) -> DataFrame:
    """Build an SCD Type 2 history of daily totals, with ``valid_from`` and ``valid_to`` bounds.

    A row is added when its delivery arrives and retracted when the next one does. A running sum
    over these events gives the totals at any point in time without building a snapshot for each.
    """
    next_received_at = F.lead("received_at").over(
        Window.partitionBy("file_path").orderBy("received_at")
    )
    superseded = (
        reports.select(*DELIVERY_KEYS)
        .distinct()
        .withColumn("replaced_at", next_received_at)
        .dropna()
    )
    clean_reports = join_lookup(
        clean_report_rows(reports, aliases, strict=False),
        superseded,
        DELIVERY_KEYS,
        "left",
    )

    events = F.array(
        F.struct(F.col("received_at").alias("valid_from"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced_at").alias("valid_from"), F.lit(-1).alias("sign")),
    )
    net_changes = (
        clean_reports.select(*PANEL_KEY, *MEASURES, F.inline(events))
        .dropna(subset="valid_from")
        .groupBy(*PANEL_KEY, "valid_from")
        .agg(*_signed_sums())
    )

    version_window = Window.partitionBy(*PANEL_KEY).orderBy("valid_from")
    running_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_row_count = F.sum("report_rows").over(running_window)
    presence_changed = (running_row_count > 0) != (
        running_row_count - F.col("report_rows") > 0
    )
    running_totals = net_changes.select(
        *PANEL_KEY,
        "valid_from",
        *[F.sum(measure).over(running_window).alias(measure) for measure in MEASURES],
        (running_row_count > 0).alias("present"),
        (presence_changed | _any_nonzero(*MEASURES)).alias("changed"),
    )
    versions = running_totals.filter("changed").withColumn(
        "valid_to", F.lead("valid_from").over(version_window)
    )
    return versions.filter("present").select(
        *PANEL_KEY, "valid_from", "valid_to", *MEASURES
    )


def _conditional_sums(side: str) -> Column:
    """Sum the measures into a struct over rows where column ``side`` is true; null if none are."""
    sums = [
        F.sum(F.when(F.col(side), F.col(measure))).alias(measure)
        for measure in MEASURES
    ]
    return F.when(F.count_if(side) > 0, F.struct(*sums)).alias(side)


def _collect_dates_where(condition: Column) -> Column:
    return F.sort_array(F.collect_set(F.when(condition, F.col(DATE))))


def _make_next_date_lookup(dates: Sequence[date]) -> Callable[[Column], Column]:
    """Return a function mapping a date to the next in ``dates``, or to null if last or absent."""
    return lambda date_col: F.get(
        array_literal([None, *dates[1:]], "date"),
        F.array_position(array_literal(dates, "date"), date_col).cast("int"),
    )


def _document_counts(side: str, axis: Sequence[date]) -> Column:
    """Return the counts for the row's location and date in the ``side`` panel; null if absent."""
    lookup_dates = F.col(DATE), _make_next_date_lookup(axis[::-1])(F.col(DATE))
    count_cols = []
    for measure in MEASURES:
        total, previous_total = (
            F.nvl(F.col("series")[date_col][side][measure], F.lit(0))
            for date_col in lookup_dates
        )
        count_cols += total.alias(f"total_{measure}"), (total - previous_total).alias(
            f"new_{measure}"
        )
    return F.when(F.col(f"in_{side}") & date_filter(axis), F.struct(*count_cols)).alias(
        side
    )


def _signed_sums() -> list[Column]:
    sign = F.col("sign").cast("bigint")
    return [
        *[F.sum(sign * F.col(m)).alias(m) for m in MEASURES],
        F.sum(sign).alias("report_rows"),
    ]


def _any_nonzero(*col_names: str) -> Column:
    return F.greatest(*[F.col(name) != 0 for name in col_names])
