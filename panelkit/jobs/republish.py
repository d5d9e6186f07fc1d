"""Daily job: ingest late and corrected files, recompute the panel, and upsert over the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.columns import PANEL_KEY, LOCATION_KEY
from panelkit.functions.dates import date_filter
from panelkit.jobs.intake import build_validated_totals
from panelkit.operators.axis import axis_from_dates, report_dates
from panelkit.operators.documents import PANEL_SCHEMA
from panelkit.operators.lookups import join_lookup
from panelkit.operators.panel import build_delta_panel
from panelkit.operators.revisions import filter_latest_deliveries
from panelkit.sources.aliases import Aliases
from panelkit.storage.tables import KeyedTable


class Republisher:
    """Publishes numbered runs to a store under ``folder``, with a quarantine folder for each run.

    Nothing is deleted, so a document whose ``run_no`` is not the latest belongs to a location or
    date that is no longer in the source.
    """

    def __init__(self, spark: SparkSession, folder: str, aliases: Aliases):
        schema = f"{PANEL_SCHEMA}, run_no int"
        self.store = KeyedTable(spark, f"{folder}/store", schema, PANEL_KEY)
        self._folder = folder
        self._aliases = aliases

    def publish(self, reports: DataFrame, run_no: int) -> bool:
        """Atomically upsert the reports' delta panel. Return False if the run is already committed.

        Every run updates nearly every document, so the store is rewritten to avoid merge-on-read.
        The panel is dense, so stale documents are those whose location or date is missing from it.
        """
        if self.store.latest().includes(run_no):
            return False
        totals = build_validated_totals(reports, self._aliases, self.quarantine(run_no))
        dates = report_dates(totals)
        documents = build_delta_panel(totals, axis=axis_from_dates(dates)).withColumn(
            "run_no", F.lit(run_no)
        )
        if self.store.latest().segments:
            locations = totals.select(
                *LOCATION_KEY, F.lit(True).alias("present")
            ).distinct()
            existing = join_lookup(self.store.read(), locations, LOCATION_KEY, "left")
            stale_documents = existing.filter(F.isnull("present") | ~date_filter(dates))
            documents = documents.unionByName(stale_documents.drop("present"))
        return self.store.overwrite(documents, step=run_no)

    def refresh(self, reports: DataFrame, revisions: DataFrame, run_no: int) -> bool:
        """Call `publish` with the latest delivery of every file in the reports and revisions."""
        if self.store.latest().includes(run_no):
            return False
        return self.publish(
            filter_latest_deliveries(reports.unionByName(revisions)), run_no
        )

    def next_run_no(self) -> int:
        """Return the last committed run number plus one."""
        return (self.store.latest().step or 0) + 1

    def quarantine(self, run_no: int) -> str:
        """Return the quarantine path for the run's rejected rows."""
        return f"{self._folder}/quarantine/run-{run_no}"
