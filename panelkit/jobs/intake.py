"""Shared first step of the batch jobs: validate raw reports and aggregate daily totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from panelkit.columns import PANEL_KEY
from panelkit.operators.cleanse import clean_report_rows
from panelkit.operators.panel import measure_sums, split_totals_and_rejects
from panelkit.sinks.quarantine import write_quarantine
from panelkit.sources.aliases import Aliases
from panelkit.storage.scratch import materialize


def build_validated_totals(
    reports: DataFrame,
    aliases: Aliases,
    quarantine: str | None,
    *,
    extra: Sequence[Column] = (),
    allow_empty: bool = True,
) -> DataFrame:
    """Return the materialized daily totals of the reports, with any ``extra`` aggregates.

    Invalid rows are written to the ``quarantine`` folder. Without one, the job fails on the first
    invalid row, before any output is modified. Either way the reports are read once. Jobs that
    overwrite their output disable ``allow_empty`` so that a wrong input cannot erase it.
    """
    if quarantine is None:
        cleaned = clean_report_rows(reports, aliases)
        totals = materialize(cleaned.groupBy(*PANEL_KEY).agg(*measure_sums(), *extra))
    else:
        totals, rejects = split_totals_and_rejects(reports, aliases, extra)
        write_quarantine(rejects, quarantine)
    if not allow_empty and totals.isEmpty():
        raise ValueError("the input holds no sound report rows")
    return totals
