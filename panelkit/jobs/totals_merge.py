"""Incrementally merge deliveries into a persisted table of daily totals."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.columns import DATE, MEASURES, PANEL_KEY
from panelkit.functions.paths import file_date
from panelkit.operators.lookups import join_lookup
from panelkit.operators.panel import validate_and_aggregate
from panelkit.operators.revisions import DELIVERY_KEYS
from panelkit.operators.rows import repeat_rows
from panelkit.sinks.quarantine import QUARANTINE_SCHEMA
from panelkit.sources.aliases import Aliases
from panelkit.storage.scratch import materialize
from panelkit.storage.tables import AppendTable, KeyedTable, parse_dates

TOTALS_SCHEMA = """
    state string, country string, record_date date, confirmed bigint, deaths bigint,
    recovered bigint, report_rows bigint
"""
_LEDGER_SCHEMA = """
    run_no int, file_path string, received_at timestamp_ntz, record_date date, outcome string,
    report_rows bigint, rejected_rows bigint, places_after bigint, confirmed_after bigint
"""
_ENTRY_SCHEMA = f"""
    run_no int, source string, file_path string, received_at timestamp_ntz, {TOTALS_SCHEMA},
    reject struct<{QUARANTINE_SCHEMA}>
"""
_SOURCE_DELIVERY_KEY = ["source", *DELIVERY_KEYS]


class TotalsTable:
    """Daily totals stored under ``folder``, computed from the latest delivery of each file.

    An append-only *entries* table holds each delivery's per-location subtotals and rejected rows.
    A run first commits the entries for new deliveries, then recomputes the affected dates from
    the entries. As a result, the caller tracks no state, other dates are untouched, and an
    interrupted run is completed by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str, aliases: Aliases):
        self.table = KeyedTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, PANEL_KEY, by_month=True
        )
        self._entries = AppendTable(
            spark, f"{folder}/entries", _ENTRY_SCHEMA, by_month=True
        )
        self._aliases = aliases

    def merge(self, run_no: int = 1, **sources: DataFrame) -> bool:
        """Merge deliveries from the named report DataFrames. Return False if none are new.

        A source may hold the full history or only recent deliveries, but each delivery must be
        complete. Deliveries with the same file and timestamp from different sources are all
        counted. A run with new data is recorded as ``run_no`` or the last run number plus one,
        whichever is greater.
        """
        self._settle()
        last_commit = self._entries.latest()
        run_no = max(run_no, (last_commit.step or 0) + 1)
        known_sources = set(
            last_commit.facts["sources"] if last_commit.segments else ()
        )
        tagged_dfs = (
            df.withColumn("source", F.lit(name)) for name, df in sources.items()
        )
        reports = reduce(DataFrame.unionByName, tagged_dfs)
        if known_sources & sources.keys():
            reports = self._unseen(reports)
        entries = validate_and_aggregate(
            reports, self._aliases, keys=_SOURCE_DELIVERY_KEY
        )
        entries = entries.withColumn("run_no", F.lit(run_no))
        metadata = {"sources": sorted(known_sources | sources.keys())}
        has_new_entries = self._entries.append(
            entries, step=run_no, if_any=True, facts=metadata
        )
        self._settle()
        return has_new_entries

    def quarantine(self) -> DataFrame:
        """Return the rejected rows from all deliveries so far, each with its ``reason``."""
        rejected = self._entries.read().filter(F.isnotnull("reject"))
        return repeat_rows(rejected.select("reject.*", "report_rows"), "report_rows")

    def _unseen(self, reports: DataFrame) -> DataFrame:
        """Filter out already ingested deliveries, reading entries only for the incoming dates."""
        dates = (
            reports.select("file_path").distinct().select(file_date(F.col("file_path")))
        )
        entries = self._entries.read([day for (day,) in dates.distinct().collect()])
        ingested_keys = entries.select(_SOURCE_DELIVERY_KEY).distinct()
        return join_lookup(reports, ingested_keys, _SOURCE_DELIVERY_KEY, "left_anti")

    def _settle(self) -> None:
        """Complete any pending writes for the last run that committed its entries."""
        last_commit = self._entries.latest()
        if last_commit.step:
            self._finish(last_commit.step, parse_dates(last_commit.last_dates))

    def _finish(self, run_no: int, dates: list[date | None]) -> None:
        """Recompute and upsert totals for keys in any current or past delivery of the run's files."""
        if self.table.latest().includes(run_no):
            return
        entries = self._entries.read(dates)
        file_versions = entries.groupBy("file_path").agg(
            F.max("received_at").alias("newest"),
            (F.max("run_no") == run_no).alias("revised"),
        )
        valid_df = join_lookup(
            entries.filter(F.isnull("reject.reason")), file_versions, ["file_path"]
        )
        is_latest = F.col("received_at") == F.col("newest")
        sums = (
            F.sum(F.when(is_latest, valid_df[c])).alias(c)
            for c in (*MEASURES, "report_rows")
        )
        totals = valid_df.groupBy(*PANEL_KEY).agg(
            *sums, F.max("revised").alias("revised")
        )
        self.table.upsert(
            totals.filter("revised"), delete_when=F.isnull("report_rows"), step=run_no
        )


class LedgeredTotals(TotalsTable):
    """A `TotalsTable` with an audit log, `ledger`, of each delivery's outcome in each run.

    The outcome is ``ignored`` if a newer delivery of the file exists as of that run, ``replaced``
    if earlier runs ingested only older deliveries of it, and ``added`` otherwise. Each row also
    records the location count and confirmed cases for the file's date immediately after the run.
    """

    def __init__(self, spark: SparkSession, folder: str, aliases: Aliases):
        super().__init__(spark, folder, aliases)
        self.ledger = AppendTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def _finish(self, run_no: int, dates: list[date | None]) -> None:
        super()._finish(run_no, dates)
        if self.ledger.latest().includes(run_no):
            return
        received_at = F.col("received_at")
        row_count = F.col("report_rows")
        rejected_count = F.when(F.isnotnull("reject.reason"), row_count)
        deliveries = self._entries.read(dates).groupBy(
            "run_no", *_SOURCE_DELIVERY_KEY, DATE
        )
        deliveries = materialize(
            deliveries.agg(
                F.sum(row_count).alias("report_rows"),
                F.sum(rejected_count).alias("rejected_rows"),
            )
        )
        file_versions = deliveries.groupBy("file_path").agg(
            F.max(received_at).alias("newest"),
            F.max(F.when(F.col("run_no") < run_no, received_at)).alias("newest_before"),
        )
        daily_stats = self.table.read(dates).groupBy(DATE)
        daily_stats = daily_stats.agg(
            F.count("*").alias("places_after"),
            F.sum("confirmed").alias("confirmed_after"),
        )
        outcome = (
            F.when(F.col("newest") > received_at, "ignored")
            .when(F.col("newest_before") < received_at, "replaced")
            .otherwise("added")
        )
        ledger_rows = deliveries.filter(F.col("run_no") == run_no).join(
            file_versions, "file_path"
        )
        ledger_rows = join_lookup(
            ledger_rows.withColumn("outcome", outcome), daily_stats, [DATE], "left"
        )
        self.ledger.append(ledger_rows.fillna(0), step=run_no)
