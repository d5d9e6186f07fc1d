"""Command-line interface: run with ``python -m panelkit COMMAND`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from panelkit.functions.ids import DEFAULT_ID_BITS, ID_TYPES
from panelkit.jobs.backfill import Backfill
from panelkit.jobs.drift_archive import archive_all_columns
from panelkit.jobs.feed import build_feed
from panelkit.jobs.population import load_population
from panelkit.jobs.republish import Republisher
from panelkit.jobs.snapshot import SINKS, run_snapshot
from panelkit.jobs.totals_merge import LedgeredTotals
from panelkit.operators import dashboard, tidy
from panelkit.operators.documents import PANEL_SCHEMA
from panelkit.plans.catalog import discover_queries
from panelkit.session import build_session
from panelkit.sinks.bulk import DEFAULT_INDEX
from panelkit.sinks.csv_files import PER_TASK, FileCount
from panelkit.sinks.folders import check_no_path_overlap, save_table
from panelkit.sources.aliases import Aliases
from panelkit.sources.csv_tables import read_census, read_feed, reload_export
from panelkit.sources.report_files import (
    read_by_header,
    read_report_files,
    stream_report_files,
)
from panelkit.sources.warehouse import (
    SCHEMAS,
    check_required_columns,
    read_aliases,
    read_table,
    stream_parquet,
    table_path,
)
from panelkit.storage.tables import open_table
from panelkit.streaming.aggregates import (
    DailyTotalsJob,
    SlidingWindowJob,
    ThresholdAlertsJob,
)
from panelkit.streaming.documents import DeltaDocumentsJob
from panelkit.streaming.ingest import CleanReportsJob, DeduplicateReportsJob
from panelkit.streaming.job import ReportStreamJob
from panelkit.streaming.replacements import CurrentCountryTotalsJob

# Table name -> (streaming job class, Parquet input schema). A None schema means daily CSV input.
WATCHED_TABLES = {
    "panel": (DeltaDocumentsJob, None),
    "clean": (CleanReportsJob, None),
    "totals": (DailyTotalsJob, SCHEMAS["daily_reports"]),
    "countries": (CurrentCountryTotalsJob, SCHEMAS["daily_reports"]),
    "distinct": (DeduplicateReportsJob, SCHEMAS["daily_reports"]),
    "weeks": (SlidingWindowJob, SCHEMAS["dashboard_feed"]),
    "alerts": (ThresholdAlertsJob, PANEL_SCHEMA),
}
MAX_DISPLAY_ROWS = 25


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("panelkit").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{query.summary}")
        return
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        args.run(spark, args)
    except (OSError, ValueError, AnalysisException, SparkRuntimeException) as error:
        raise SystemExit(f"panelkit {args.command}: {error}") from error


def _cmd_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute totals and increments from daily files and write them to a sink."""
    run_snapshot(
        spark,
        args.input,
        args.sink,
        args.target,
        aliases=_aliases(spark, args),
        quarantine=args.quarantine,
        options=dict(args.option),
        files=args.files,
        index=args.index,
        id_bits=args.id_bits,
    )


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the panel month by month; rerun to resume after an interruption."""
    reports = read_report_files(spark, args.input)
    Backfill(spark, args.target).run(reports, _aliases(spark, args), args.max_months)


def _cmd_republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the latest delivery of every file in a warehouse, upserting over the previous run."""
    job = Republisher(spark, args.target, read_aliases(spark, args.input))
    reports = read_table(spark, args.input, "daily_reports")
    revisions = read_table(spark, args.input, "report_revisions")
    run_no = args.run_no or job.next_run_no()
    published = job.refresh(reports, revisions, run_no)
    print(
        f"published run {run_no}"
        if published
        else f"run {run_no} is past; nothing was written"
    )


def _cmd_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a warehouse's new deliveries into the stored totals and record them in a ledger."""
    totals = LedgeredTotals(spark, args.target, read_aliases(spark, args.input))
    merged = totals.merge(
        reports=read_table(spark, args.input, "daily_reports"),
        revisions=read_table(spark, args.input, "report_revisions"),
    )
    print("merged the new deliveries" if merged else "no delivery is new")


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive."""
    check_no_path_overlap(spark, args.input, args.target)
    job_cls, schema = WATCHED_TABLES[args.table]
    if issubclass(job_cls, ReportStreamJob):
        job = job_cls(spark, args.target, _aliases(spark, args))
    else:
        job = job_cls(spark, args.target)
    if schema is None:
        job.run(stream_report_files(spark, args.input), args.every)
    else:
        check_required_columns(spark, args.input, schema)
        job.run(stream_parquet(spark, args.input, schema), args.every)


def _table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read a table that a job maintains, such as a document store."""
    table = open_table(spark, args.input)
    if args.compact:
        table.compact()
    if args.unused:
        print(*table.unused_segments(), sep="\n")
        return
    _show_or_save(table.read(), args)


def _cmd_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the dashboard's CSV from daily files and the census."""
    check_no_path_overlap(spark, args.input, args.census, args.target, args.quarantine)
    reports = read_report_files(spark, args.input)
    census = read_census(spark, args.census)
    build_feed(reports, _aliases(spark, args), census, args.target, args.quarantine)


def _cmd_population(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the census CSV as a table with one row per state name."""
    load_population(spark, args.input, args.target)


def _cmd_listing(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the latest records of a dashboard CSV by total cases."""
    _show_or_save(
        dashboard.build_listing(dashboard.parse_feed(read_feed(spark, args.input))),
        args,
    )


def _cmd_explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Union daily files by header name and tidy them without rejecting any rows."""
    reports = read_by_header(spark, args.input, tidy.TIDY_INPUT_COLUMNS)
    _show_or_save(tidy.tidy_reports(reports, _aliases(spark, args).countries), args)


def _cmd_stack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Union CSV files by header name, keeping all columns as strings."""
    _show_or_save(read_by_header(spark, args.input), args)


def _cmd_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all columns of a warehouse's archived files to one table, keyed by file and line."""
    check_no_path_overlap(
        spark, args.target, *[table_path(args.input, name) for name in SCHEMAS]
    )
    archive_all_columns(read_table(spark, args.input, "report_lines"), args.target)


def _cmd_reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read a CSV export back as one typed table."""
    _show_or_save(reload_export(spark, args.input), args)


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of warehouse tables."""
    table_paths = [table_path(args.input, name) for name in SCHEMAS]
    _show_or_save(
        discover_queries()[args.name].run(spark, args.input), args, table_paths
    )


def _aliases(spark: SparkSession, args: argparse.Namespace) -> Aliases:
    return read_aliases(spark, args.aliases) if args.aliases else Aliases.of(spark)


def _show_or_save(
    result: DataFrame, args: argparse.Namespace, inputs: Sequence[str] = ()
) -> None:
    """Show the result, or save it if a target is given. The target must not overlap the inputs."""
    if args.target:
        check_no_path_overlap(
            result.sparkSession, args.target, *(inputs or [args.input])
        )
        save_table(result, args.target)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number above 0, not {text!r}"
        )
    return int(text)


def _parse_file_count(text: str) -> FileCount:
    return text if text == PER_TASK else _parse_positive_int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelkit")
    parser.add_argument(
        "--master", help="Spark master; by default the one that is configured"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the named queries.")

    def add_command(name, handler, *, can_show=False, aliases=False, quarantine=False):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", required=True, help="folder, file or glob to read"
        )
        target_help = (
            "Parquet folder; without it, a few rows are shown"
            if can_show
            else "where to write"
        )
        subparser.add_argument("--target", required=not can_show, help=target_help)
        if aliases:
            subparser.add_argument(
                "--aliases", help="folder of alias tables; default: the built-in ones"
            )
        if quarantine:
            subparser.add_argument(
                "--quarantine", help="folder for bad rows; without it they are errors"
            )
        return subparser

    snapshot = add_command("snapshot", _cmd_snapshot, aliases=True, quarantine=True)
    snapshot.add_argument("--sink", required=True, choices=SINKS)
    snapshot.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a setting of the sink's writer or connector; may be repeated",
    )
    snapshot.add_argument(
        "--files",
        type=_parse_file_count,
        default=1,
        help=f"number of CSV files, or {PER_TASK}",
    )
    snapshot.add_argument(
        "--index", default=DEFAULT_INDEX, help="index named in bulk requests"
    )
    snapshot.add_argument(
        "--id-bits", type=int, choices=ID_TYPES, default=DEFAULT_ID_BITS
    )

    add_command("backfill", _cmd_backfill, aliases=True).add_argument(
        "--max-months", type=_parse_positive_int
    )

    republish = add_command("republish", _cmd_republish)
    republish.add_argument(
        "--run-no", type=_parse_positive_int, help="default: the one after the last"
    )

    watch = add_command("watch", _cmd_watch, aliases=True)
    watch.add_argument("--table", choices=WATCHED_TABLES, default="panel")
    watch.add_argument(
        "--every", help="such as '1 minute'; default: take what is there and stop"
    )

    feed = add_command("feed", _cmd_feed, aliases=True, quarantine=True)
    feed.add_argument("--census", required=True, help="the census CSV")

    add_command("listing", _cmd_listing, can_show=True)
    add_command("merge", _cmd_merge)
    add_command("archive", _cmd_archive)
    add_command("stack", _cmd_stack, can_show=True)
    add_command("population", _cmd_population)
    add_command("explore", _cmd_explore, can_show=True, aliases=True)
    add_command("reload", _cmd_reload, can_show=True)

    table = add_command("table", _table, can_show=True)
    table.add_argument(
        "--compact", action="store_true", help="only while no job is writing to it"
    )
    table.add_argument(
        "--unused", action="store_true", help="list the folders that can be expired"
    )

    query = add_command("query", _cmd_query, can_show=True)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see 'panelkit list'"
    )
    return parser
