"""Streaming jobs that maintain an aggregate in a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelkit.columns import DATE, MEASURES, PANEL_KEY, LOCATION_KEY
from panelkit.functions.dates import date_filter
from panelkit.jobs.totals_merge import TOTALS_SCHEMA
from panelkit.operators.axis import report_dates
from panelkit.operators.dashboard import aggregate_sliding_windows, parse_feed
from panelkit.operators.grouping import partition_by
from panelkit.operators.panel import split_totals_and_rejects
from panelkit.operators.series import explode_reached_thresholds
from panelkit.streaming.job import ReportStreamJob, StreamJob, build_update_writer


class DailyTotalsJob(ReportStreamJob):
    """Maintains totals per location and date, with the arrival time of their latest report.

    The output table serves as the state, and each batch ID is applied at most once.
    """

    SCHEMA = f"{TOTALS_SCHEMA}, last_received_at timestamp_ntz"
    KEY = PANEL_KEY

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"totals": stream_df.writeStream.foreachBatch(self.take)}

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Read the batch once, quarantine invalid rows and add the rest to their dates' totals."""
        if self.table.latest().includes(batch_id):
            return
        last_received_at = F.max("received_at").alias("last_received_at")
        incoming_df, rejected_df = split_totals_and_rejects(
            batch_df, self.aliases, [last_received_at]
        )
        self.quarantine.append(rejected_df, step=batch_id)

        dates = report_dates(incoming_df)
        written_df = self.table.written_rows().filter(date_filter(dates))
        row_count = incoming_df.select().union(written_df.select()).count()
        stored_df = self.table.read(dates).withColumn("arrived", F.lit(False))
        combined_df = incoming_df.withColumn("arrived", F.lit(True)).unionByName(
            stored_df
        )
        sum_exprs = [F.sum(name).alias(name) for name in (*MEASURES, "report_rows")]
        max_exprs = [
            F.max(name).alias(name) for name in ("last_received_at", "arrived")
        ]
        totals_df = (
            partition_by(combined_df, LOCATION_KEY, row_count)
            .groupBy(*PANEL_KEY)
            .agg(*sum_exprs, *max_exprs)
        )
        self.table.upsert(totals_df.filter("arrived"), step=batch_id)


class SlidingWindowJob(StreamJob):
    """Maintains seven-day sliding window case and death counts per country from the feed."""

    SCHEMA = """
        country string, window_end date, feed_rows bigint, new_cases double, new_deaths double
    """
    KEY = ("country", "window_end")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "weeks": build_update_writer(
                self.table.upsert, aggregate_sliding_windows(parse_feed(stream_df))
            )
        }


class ThresholdAlertsJob(StreamJob):
    """Emits an alert when a location first reaches a threshold. Late data can backdate it."""

    SCHEMA = "state string, country string, threshold int, reached_on date, total_confirmed bigint"
    KEY = (*LOCATION_KEY, "threshold")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"alerts": stream_df.writeStream.foreachBatch(self.take)}

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's alerts that are new or earlier than the stored ones."""
        candidates_df = explode_reached_thresholds(batch_df).groupBy(*self.KEY)
        candidates_df = candidates_df.agg(
            F.min(F.struct(F.col(DATE).alias("reached_on"), "total_confirmed"))
        )
        candidates_df = candidates_df.toDF(*self.KEY, "first").select(
            *self.KEY, "first.*"
        )
        stored_df = self.table.read().select(
            *self.KEY, F.col("reached_on").alias("stored_on")
        )
        alerts_df = candidates_df.join(stored_df.hint("merge"), list(self.KEY), "left")
        is_new_or_earlier = F.isnull("stored_on") | (
            F.col("reached_on") < F.col("stored_on")
        )
        self.table.upsert(alerts_df.filter(is_new_or_earlier), step=batch_id)
