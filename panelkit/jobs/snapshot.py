"""Main job: build the delta panel from all daily files and write it to one of three sinks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from panelkit.functions.ids import DEFAULT_ID_BITS
from panelkit.jobs.intake import build_validated_totals
from panelkit.operators.axis import date_axis
from panelkit.operators.documents import to_documents, to_export
from panelkit.operators.panel import build_delta_panel
from panelkit.sinks.bulk import DEFAULT_INDEX, write_bulk_files
from panelkit.sinks.csv_files import FileCount, write_csv
from panelkit.sinks.documents import INDEX_PREFIX, document_target
from panelkit.sinks.folders import check_no_path_overlap, check_safe_to_overwrite
from panelkit.sources.aliases import Aliases
from panelkit.sources.report_files import read_report_files

SINKS = ("csv", "es", "bulk")


def run_snapshot(
    spark: SparkSession,
    source: str,
    sink: str,
    target: str,
    *,
    aliases: Aliases | None = None,
    quarantine: str | None = None,
    options: Mapping[str, str] | None = None,
    files: FileCount = 1,
    index: str = DEFAULT_INDEX,
    id_bits: int = DEFAULT_ID_BITS,
    allow_empty: bool = False,
) -> None:
    """Read the daily files under ``source`` and write their totals and deltas to ``target``.

    Args:
        sink: ``csv`` overwrites the target directory with an export. ``es`` upserts documents into
            the table at the target path, or into a live index if the target is ``index:NAME``.
            ``bulk`` overwrites the target directory with bulk request files.
        aliases: Location name aliases. Defaults to the built-in aliases.
        quarantine: Directory for invalid rows. If unset, an invalid row fails the job before any
            output is written.
        options: Options that override the defaults of the sink's writer or connector.
        files: Number of CSV files, or ``per-task``, which suits large exports.
        index: Target index for bulk requests.
        id_bits: Bit width of document ids. Must not change for a given store or index.
        allow_empty: Write an empty result instead of treating it as an error.
    """
    if sink not in SINKS:
        raise ValueError(f"sink must be one of {', '.join(SINKS)}, not {sink!r}")
    check_no_path_overlap(
        spark, source, quarantine, None if target.startswith(INDEX_PREFIX) else target
    )
    if sink != "es":
        check_safe_to_overwrite(spark, target)

    reports = read_report_files(spark, source)
    aliases = aliases or Aliases.of(spark)
    totals = build_validated_totals(
        reports, aliases, quarantine, allow_empty=allow_empty
    )
    panel = build_delta_panel(totals, axis=date_axis(totals))
    if sink == "csv":
        write_csv(to_export(panel), target, files, options)
        return

    documents = to_documents(panel, id_bits)
    if sink == "es":
        document_target(spark, target, options, id_bits).publish(documents)
    else:
        write_bulk_files(documents, target, index, options=options)
