"""Incrementally maintain the delta panel from reports that may arrive out of order."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelkit.columns import COUNTS, MEASURES, PANEL_KEY, LOCATION_KEY
from panelkit.functions.dates import date_filter
from panelkit.operators.axis import axis_from_dates, report_dates, densify_over_axis
from panelkit.operators.documents import PANEL_SCHEMA
from panelkit.operators.grouping import partition_by
from panelkit.operators.panel import split_totals_and_rejects, with_increments
from panelkit.storage.scratch import prepare_lookup
from panelkit.streaming.job import ReportStreamJob


class DeltaDocumentsJob(ReportStreamJob):
    """Maintains a table that, after every batch, equals the delta panel of all rows seen so far.

    A new date affects locations that are absent from the batch, which per-key streaming state
    cannot express. The output table therefore serves as the state, and each batch ID is applied at
    most once.
    """

    SCHEMA = PANEL_SCHEMA
    KEY = PANEL_KEY

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"documents": stream_df.writeStream.foreachBatch(self.take)}

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine the batch's invalid rows, then upsert the documents its valid rows change."""
        commit = self.table.latest()
        if commit.includes(batch_id):
            return
        incoming_df, rejected_df = split_totals_and_rejects(batch_df, self.aliases)
        self.quarantine.append(rejected_df, step=batch_id)

        known_dates = set(map(date.fromisoformat, commit.facts.get("dates", [])))
        incoming_dates = set(report_dates(incoming_df))
        row_count = (
            incoming_df.select().union(self.table.written_rows().select()).count()
        )
        changed_df = compute_changed_documents(
            self.table.read(), known_dates, incoming_df, incoming_dates, row_count
        )
        dates = sorted(map(str, known_dates | incoming_dates))
        self.table.upsert(changed_df, step=batch_id, facts={"dates": dates})


def compute_changed_documents(
    stored_df: DataFrame,
    known_dates: set[date],
    incoming_df: DataFrame,
    incoming_dates: set[date],
    row_count: int = 0,
) -> DataFrame:
    """Return the documents inserted or updated by merging incoming totals into a stored panel.

    A date's total affects its own documents and the next date's increments. Only those dates and
    their immediate predecessors are read, and only for the locations in the batch unless it
    introduces a new date. A new location is backfilled for every date.

    Both inputs are unioned and shuffled once, by location. Their combined ``row_count``, if given,
    determines the number of partitions.
    """
    all_dates = sorted(known_dates | incoming_dates)
    affected_dates = incoming_dates | {
        next_day for day, next_day in pairwise(all_dates) if day in incoming_dates
    }
    required_dates = affected_dates | {
        day for day, next_day in pairwise(all_dates) if next_day in affected_dates
    }

    stored_subset_df = stored_df.filter(date_filter(required_dates)).select(
        *PANEL_KEY, *COUNTS
    )
    if incoming_dates <= known_dates:
        stored_subset_df = stored_subset_df.join(
            prepare_lookup(incoming_df.select(*LOCATION_KEY).distinct()),
            list(LOCATION_KEY),
            "left_semi",
        )

    combined_df = stored_subset_df.unionByName(
        incoming_df.select(*PANEL_KEY, *MEASURES), allowMissingColumns=True
    )
    max_exprs = [F.max(name).alias(name) for name in (*COUNTS, *MEASURES)]
    totals_df = (
        partition_by(combined_df, LOCATION_KEY, row_count)
        .groupBy(*PANEL_KEY)
        .agg(*max_exprs)
        .select(
            *PANEL_KEY,
            *[
                (F.zeroifnull(m) + F.zeroifnull(f"total_{m}")).alias(m)
                for m in MEASURES
            ],
            F.when(F.isnotnull("total_confirmed"), F.struct(*COUNTS)).alias("stored"),
            (
                F.count("total_confirmed").over(Window.partitionBy(*LOCATION_KEY)) == 0
            ).alias("new_place"),
        )
    )

    axis = F.when(F.col("new_place"), axis_from_dates(all_dates)).otherwise(
        axis_from_dates(required_dates)
    )
    dense_df = densify_over_axis(
        totals_df, axis, (*LOCATION_KEY, "new_place"), lagged=MEASURES
    )
    panel_df = with_increments(dense_df.fillna(0)).filter(
        F.col("new_place") | date_filter(affected_dates)
    )
    return panel_df.filter(~F.struct(*COUNTS).eqNullSafe(F.col("stored"))).select(
        *PANEL_KEY, *COUNTS
    )
