"""Data quality checks for negative increments, gaps, ID collisions and source mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.columns import COUNTS, DATE, MEASURES, PANEL_KEY, LOCATION_KEY
from panelkit.functions.dates import date_filter
from panelkit.functions.ids import export_id
from panelkit.operators.axis import (
    axis_from_dates,
    date_ordered_window,
    date_axis,
    report_dates,
    densify_over_axis,
    with_axis_position,
)
from panelkit.operators.dashboard import filter_valid_dates
from panelkit.operators.grouping import partition_by
from panelkit.operators.panel import with_increments
from panelkit.storage.scratch import materialize

FEED_MEASURES = ("cases", "deaths")


def find_negative_increments(dense_panel: DataFrame) -> DataFrame:
    """Find decreases in a `densify_with_previous` panel and attribute each to a gap or revision."""
    delta_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(f"previous_{measure}").alias("previous_total"),
            F.col(measure).alias("current_total"),
            (F.col(measure) - F.col(f"previous_{measure}")).alias("delta"),
        )
        for measure in MEASURES
    ]
    cause = F.when(F.col("reported"), "revised_down").otherwise("missing_report")
    deltas = dense_panel.select(
        *PANEL_KEY, F.inline(F.array(*delta_structs)), cause.alias("cause")
    )
    return deltas.filter(F.col("delta") < 0)


def find_reporting_gaps(totals: DataFrame) -> DataFrame:
    """Find runs of consecutive report dates that a location missed after its first report.

    Gaps are derived from adjacent rows of the sparse totals, which avoids building a dense panel.
    """
    totals = materialize(totals.select(*PANEL_KEY, "confirmed"))
    axis = date_axis(totals)
    window = date_ordered_window()
    lead_cols = {
        f"{name}_after": F.lead(name).over(window) for name in ("position", "confirmed")
    }
    totals_with_next = with_axis_position(totals, axis).withColumns(lead_cols)
    start_pos = F.col("position") + 1
    end_pos = F.coalesce(F.col("position_after") - 1, F.size(axis))
    return totals_with_next.filter(start_pos <= end_pos).select(
        *LOCATION_KEY,
        F.element_at(axis, start_pos).alias("gap_start"),
        F.element_at(axis, end_pos).alias("gap_end"),
        (end_pos - start_pos + 1).cast("bigint").alias("missed_dates"),
        F.col("confirmed").alias("confirmed_before"),
        "confirmed_after",
    )


def find_id_collisions(panel_keys: DataFrame) -> DataFrame:
    """Find panel keys whose 32-bit export ID collides with that of another key."""
    ids = panel_keys.select(*PANEL_KEY, export_id().alias("id"))
    id_counts = ids.withColumn(
        "sharing_documents", F.count("*").over(Window.partitionBy("id"))
    )
    return id_counts.filter(F.col("sharing_documents") > 1)


def reconcile(stored_docs: DataFrame, totals: DataFrame) -> DataFrame:
    """Count unchanged, changed, missing and orphaned documents per location.

    Compares the stored documents with those that publishing ``totals`` would produce. Both inputs
    share a single shuffle by location; the expected documents are then generated from the sparse
    totals and counted within each partition.
    """
    totals = materialize(totals.select(*PANEL_KEY, *MEASURES))
    dates = report_dates(totals)
    stored_docs = stored_docs.select(*PANEL_KEY, *COUNTS)
    counts = F.struct(*[F.col(name).cast("bigint").alias(name) for name in COUNTS])
    combined = stored_docs.filter(date_filter(dates)).unionByName(
        totals, allowMissingColumns=True
    )
    max_aggs = [F.max(name).alias(name) for name in (*COUNTS, *MEASURES)]
    sparse_panel = (
        partition_by(combined, LOCATION_KEY, combined.count())
        .groupBy(*PANEL_KEY)
        .agg(*max_aggs)
        .select(
            *PANEL_KEY,
            *MEASURES,
            F.when(F.isnotnull("total_confirmed"), counts).alias("old"),
            (F.count("confirmed").over(Window.partitionBy(*LOCATION_KEY)) > 0).alias(
                "in_panel"
            ),
        )
    )
    dense_panel = densify_over_axis(
        sparse_panel,
        axis_from_dates(dates),
        (*LOCATION_KEY, "in_panel"),
        lagged=MEASURES,
    )
    expected_counts = F.when(F.col("in_panel"), counts).alias("new")
    pairs = with_increments(dense_panel.fillna(0)).select(
        *PANEL_KEY, "old", expected_counts
    )
    off_axis_docs = stored_docs.filter(~date_filter(dates)).select(
        *PANEL_KEY, counts.alias("old")
    )

    old, new = F.col("old"), F.col("new")
    return (
        pairs.unionByName(off_axis_docs, allowMissingColumns=True)
        .groupBy(*LOCATION_KEY)
        .agg(
            F.count_if(old == new).alias("same_documents"),
            F.count_if(old != new).alias("changed_documents"),
            F.count_if(old.isNull() & new.isNotNull()).alias("missing_documents"),
            F.count_if(new.isNull() & old.isNotNull()).alias("orphan_documents"),
            F.min(F.when(~old.eqNullSafe(new), F.col(DATE))).alias("first_difference"),
        )
    )


def find_inconsistent_increments(records: DataFrame) -> DataFrame:
    """Find days where a feed's reported increment differs from the daily change in its totals."""
    count_cols = [
        f"{prefix}_{measure}"
        for measure in FEED_MEASURES
        for prefix in ("new", "total")
    ]
    daily_counts = (
        filter_valid_dates(records)
        .groupBy(*PANEL_KEY)
        .agg(*[F.max(name).alias(name) for name in count_cols])
    )

    window = date_ordered_window()
    is_consecutive_day = F.datediff(DATE, F.lag(DATE).over(window)) == 1
    checks = []
    for measure in FEED_MEASURES:
        delta = F.col(f"total_{measure}") - F.lag(f"total_{measure}").over(window)
        checks.append(
            F.struct(
                F.lit(measure).alias("measure"),
                F.col(f"new_{measure}").alias("stated_new"),
                F.when(is_consecutive_day, delta).alias("implied_new"),
            )
        )
    daily_checks = daily_counts.withColumn("checks", F.array(*checks))
    comparisons = daily_checks.select("country", "state", DATE, F.inline("checks"))
    return comparisons.filter(F.col("stated_new") != F.col("implied_new"))
