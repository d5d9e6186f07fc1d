"""Resumable backfill of the delta panel's full history, one month at a time."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import groupby, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.columns import DATE, LOCATION_KEY
from panelkit.jobs.intake import build_validated_totals
from panelkit.jobs.totals_merge import TOTALS_SCHEMA
from panelkit.operators.axis import axis_from_dates, report_dates
from panelkit.operators.documents import PANEL_SCHEMA
from panelkit.operators.panel import build_delta_panel
from panelkit.sources.aliases import Aliases
from panelkit.storage.tables import AppendTable

log = logging.getLogger(__name__)


class Backfill:
    """A backfill that stores its data and progress under ``folder``.

    The first run stages the daily totals and the distinct locations. Every month is built from the
    staged data, so a restart uses the same snapshot without rereading the reports. Each month is
    one segment of `table`, and a single commit both publishes it and marks it complete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"month_start date, {PANEL_SCHEMA}"
        self.table = AppendTable(spark, f"{folder}/panel", schema, max_segments=None)
        self.quarantine = f"{folder}/quarantine"
        self._totals = AppendTable(spark, f"{folder}/totals", TOTALS_SCHEMA)
        self._places = AppendTable(
            spark, f"{folder}/places", "state string, country string"
        )

    def run(
        self, reports: DataFrame, aliases: Aliases, max_months: int | None = None
    ) -> list[date]:
        """Build up to ``max_months`` pending months in order and return their start dates."""
        if not self._totals.latest().segments:
            staged = build_validated_totals(reports, aliases, self.quarantine)
            if staged.isEmpty():
                log.warning(
                    "the input holds no sound report rows, so nothing was started"
                )
                return []
            self._totals.append(staged)
        totals = self._totals.read()
        if not self._places.latest().segments:
            self._places.append(totals.select(*LOCATION_KEY).distinct())
        locations = self._places.read()

        last_commit = self.table.latest()
        months = _iter_months(report_dates(totals))
        pending = (
            (month, dates)
            for month, dates in months
            if not last_commit.includes(month.toordinal())
        )
        built_months = []
        for month, dates in islice(pending, max_months):
            panel = _build_month_panel(totals, locations, month, dates)
            self.table.append(
                panel, step=month.toordinal(), label=f"month-{month:%Y-%m}"
            )
            log.info("backfilled the month of %s", month)
            built_months.append(month)
        return built_months


def _iter_months(dates: Sequence[date]) -> Iterator[tuple[date, list[date]]]:
    """Yield each month and its report dates, prepending the previous report date for increments."""
    lookback_dates = []
    for month, days in groupby(dates, key=lambda day: day.replace(day=1)):
        axis_dates = [*lookback_dates, *days]
        yield month, axis_dates
        lookback_dates = axis_dates[-1:]


def _build_month_panel(
    totals: DataFrame, locations: DataFrame, month: date, dates: list[date]
) -> DataFrame:
    totals_in_range = totals.filter(F.col(DATE).between(dates[0], dates[-1]))
    # A location with no reports all month gets one placeholder row so that it is zero-filled. The
    # panel already needs a shuffle by location, so the join adds no extra one.
    joined = locations.join(totals_in_range.hint("merge"), list(LOCATION_KEY), "left")
    joined = joined.withColumn(DATE, F.coalesce(DATE, F.lit(dates[0])))
    panel = build_delta_panel(joined, axis=axis_from_dates(dates))
    return panel.filter(F.col(DATE) >= month).withColumn("month_start", F.lit(month))
