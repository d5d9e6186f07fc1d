"""Streaming country totals in which corrected files supersede their earlier versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelkit.columns import DATE, MEASURES
from panelkit.operators.axis import report_dates
from panelkit.operators.cleanse import with_location, with_reject_reason
from panelkit.operators.grouping import partition_by
from panelkit.operators.panel import measure_sums
from panelkit.operators.revisions import DELIVERY_KEYS, with_current_flag
from panelkit.sources.aliases import Aliases
from panelkit.storage.scratch import materialize
from panelkit.storage.tables import AppendTable
from panelkit.streaming.job import ReportStreamJob

_LEDGER_SCHEMA = """
    file_path string, received_at timestamp_ntz, record_date date, country string,
    confirmed bigint, deaths bigint, recovered bigint
"""


class CurrentCountryTotalsJob(ReportStreamJob):
    """Maintains totals per country and date from the latest delivery of each file.

    Each micro-batch appends its sums per delivery and country to a ledger, and totals for the
    affected dates are recomputed from that ledger. A delivery can therefore span several batches
    or arrive out of order.
    """

    SCHEMA = """
        country string, record_date date, confirmed bigint, deaths bigint, recovered bigint,
        source_files bigint
    """
    KEY = ("country", DATE)

    def __init__(self, spark: SparkSession, folder: str, aliases: Aliases):
        super().__init__(spark, folder, aliases)
        self._ledger = AppendTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"countries": stream_df.writeStream.foreachBatch(self.take)}

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch to the ledger, then upsert totals for the affected dates."""
        with self.screening(batch_df, batch_id) as screened_df:
            entries_df = materialize(_build_ledger_entries(screened_df, self.aliases))
        self._ledger.append(entries_df, step=batch_id)
        affected_df = self._ledger.read(report_dates(entries_df))
        self.table.upsert(
            _totals(affected_df), delete_when=F.col("source_files") == 0, step=batch_id
        )


def _build_ledger_entries(reports_df: DataFrame, aliases: Aliases) -> DataFrame:
    """Sum the measures by delivery, date and country.

    Rejected rows get a null country, so they add nothing to the totals but their delivery is
    still recorded.
    """
    df = with_location(with_reject_reason(reports_df).dropna(subset=DATE), aliases)
    country = F.when(F.isnull("reason"), F.col("country")).alias("country")
    return df.groupBy(*DELIVERY_KEYS, DATE, country).agg(*measure_sums())


def _totals(ledger_df: DataFrame) -> DataFrame:
    """Aggregate the current deliveries for every country and date in the ledger.

    Keys that appear only in superseded deliveries are returned with `source_files` set to 0.

    A distinct count of files would hold nearly every entry of an input split in memory. A file has
    one current delivery, with at most one entry per country and batch, so only the first entry per
    delivery and country is counted instead. That window runs over partitions of bounded size.
    """
    partition_keys = (*DELIVERY_KEYS, "country")
    entries_df = partition_by(
        with_current_flag(ledger_df).dropna(subset="country"),
        partition_keys,
        ledger_df.count(),
    )
    row_number = F.row_number().over(Window.partitionBy(*partition_keys).orderBy(DATE))
    entries_df = entries_df.withColumn("first", row_number == 1)
    is_current = F.col("current")
    return entries_df.groupBy("country", DATE).agg(
        *[
            F.sum(F.when(is_current, F.col(measure))).alias(measure)
            for measure in MEASURES
        ],
        F.count_if(is_current & F.col("first")).alias("source_files"),
    )
