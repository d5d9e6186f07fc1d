"""Micro-batch tests for streaming jobs, covering late data and batch replay after a crash."""

import os
from datetime import datetime
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelkit.operators.cleanse import clean_report_rows
from panelkit.operators.documents import PANEL_SCHEMA
from panelkit.operators.panel import aggregate_daily_totals
from panelkit.sources.report_files import stream_report_files
from panelkit.sources.warehouse import SCHEMAS, stream_parquet
from panelkit.streaming.aggregates import (
    DailyTotalsJob,
    SlidingWindowJob,
    ThresholdAlertsJob,
)
from panelkit.streaming.documents import DeltaDocumentsJob, compute_changed_documents
from panelkit.streaming.ingest import CleanReportsJob, DeduplicateReportsJob
from panelkit.streaming.replacements import CurrentCountryTotalsJob
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.stopping import stopped_at_commit
from tests.warehouses import (
    SIX_COLUMN_HEADER,
    create_arrow_table,
    day,
    make_feed_row,
    create_table_df,
    report,
    make_daily_series,
    write_files,
)

BAD_ROW = report("Stateless", None, 1)


def run_with_crash(job, stream_df, table_name: str) -> None:
    """Crash after the table commits the batch but before Spark checkpoints it, then restart."""
    crash = stopped_at_commit(table_name, committed=True)
    with pytest.raises(StreamingQueryException, match="stopped at"), crash:
        job.run(stream_df)
    job.run(stream_df)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a job on one new batch and reads its output table."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run_batch(job, rows, *, shape="daily_reports", crash_after=None):
        pq.write_table(
            create_arrow_table(shape, rows), input_dir / f"{next(file_ids)}.parquet"
        )
        stream_df = stream_parquet(spark, str(input_dir), SCHEMAS[shape])
        (
            run_with_crash(job, stream_df, crash_after)
            if crash_after
            else job.run(stream_df)
        )
        return job.table.read()

    return run_batch


def test_files_are_ingested_exactly_once_regardless_of_age(
    spark, aliases, folder, tmp_path
):
    input_dir = tmp_path / "inbox"
    lines = [SIX_COLUMN_HEADER, "WA,US,,1", "WA,US,,1", "Stateless,,,1"]
    stream_df = stream_report_files(
        spark, write_files(input_dir, {"a/03-02-2020.csv": lines})
    )
    run_with_crash(CleanReportsJob(spark, folder, aliases), stream_df, "quarantine")

    write_files(input_dir, {"b/03-01-2020.csv": lines})
    os.utime(input_dir / "b/03-01-2020.csv", (1e9, 1e9))
    job = CleanReportsJob(spark, folder, aliases)
    run_with_crash(job, stream_df, "table")

    files = ["a/03-02-2020.csv", "b/03-01-2020.csv"]
    clean_df = job.table.read().select("file_path", "state")
    assert_same_rows(clean_df, [(file, "Washington") for file in files] * 2)
    assert_same_rows(
        job.quarantine.read().select("file_path"), [(file,) for file in files]
    )


def test_totals_do_not_double_count_replayed_batch(spark, aliases, folder, deliver):
    job = DailyTotalsJob(spark, folder, aliases)
    deliver(
        job, [report("Avon", "Aland", 90, 1), report("Avon", "Aland", 1, 2, hour=3)]
    )
    totals_df = deliver(
        job, [report("Avon", "Aland", 1, 5), BAD_ROW], crash_after="table"
    )
    assert_same_rows(
        totals_df.select("record_date", "confirmed", "report_rows", "last_received_at"),
        [
            (day(1), 7, 2, datetime(2020, 3, 2, 3)),
            (day(90), 1, 1, datetime(2020, 5, 30)),
        ],
    )
    assert job.quarantine.read().count() == 1
    assert os.listdir(f"{folder}/progress") == ["totals"]


def test_document_store_matches_full_recompute_after_each_batch(
    spark, aliases, folder, deliver
):
    job = DeltaDocumentsJob(spark, folder, aliases)
    assert deliver(job, [BAD_ROW]).collect() == []
    ingested_rows = []
    for batch, crash_after in [
        ([report("Avon", "Aland", 2, 5), report("Avon", "Aland", 6, 9)], None),
        ([report("Bree", "Aland", 4, 3), report("Avon", "Aland", 2, 1)], "table"),
    ]:
        ingested_rows += batch
        assert_same_rows(
            deliver(job, batch, crash_after=crash_after),
            brute_force.delta_panel(ingested_rows),
        )


@pytest.mark.parametrize(
    ("states", "days"),
    [
        ("AB", [4]),
        ("A", [2, 10]),
        ("A", [20]),
        ("A", [0]),
        ("B", [5, 7]),
        ("Z", [6]),
        ("AZ", [1, 9, 12]),
    ],
)
def test_rewrites_only_changed_documents(spark, aliases, states, days):
    rng = Random(7)
    even_days = [*range(2, 13, 2)] * 2
    existing_rows = [
        report(rng.choice("ABC"), "Aland", n, rng.randrange(3)) for n in even_days
    ]
    batch = [
        report(state, "Aland", n, rng.randrange(3)) for state in states for n in days
    ]
    before = brute_force.delta_panel(existing_rows)
    after = brute_force.delta_panel(existing_rows + batch)

    batch_totals_df = aggregate_daily_totals(
        clean_report_rows(create_table_df(spark, "daily_reports", batch), aliases)
    )
    stored_df = spark.createDataFrame(before, PANEL_SCHEMA)
    changed_df = compute_changed_documents(
        stored_df, {row[2] for row in before}, batch_totals_df, set(map(day, days))
    )
    assert_same_rows(changed_df, set(after) - set(before))


def test_newer_delivery_replaces_older_regardless_of_arrival_order(
    spark, aliases, folder, deliver
):
    job = CurrentCountryTotalsJob(spark, folder, aliases)

    def run_batch(rows, **kwargs):
        return deliver(job, rows, **kwargs).select(
            "country", "confirmed", "source_files"
        )

    other_feed_row = report("A", "Aland", 1, 100, feed="b")
    initial_rows = [
        report("A", "Aland", 1, 1),
        report("B", "Borea", 1, 2),
        other_feed_row,
    ]
    assert_same_rows(run_batch(initial_rows), [("Aland", 101, 2), ("Borea", 2, 1)])
    revised_rows = [report("A", "Aland", 1, 10, hour=5)]
    assert_same_rows(run_batch(revised_rows, crash_after="ledger"), [("Aland", 110, 2)])
    remaining_and_stale_rows = [
        report("C", "Aland", 1, 20, hour=5),
        report("B", "Borea", 1, 7, hour=2),
    ]
    assert_same_rows(run_batch(remaining_and_stale_rows), [("Aland", 130, 2)])
    assert_same_rows(
        run_batch([report("Stateless", None, 1, hour=9)]), [("Aland", 100, 1)]
    )
    assert job.quarantine.read().count() == 1


def test_deduplicates_reports_across_crashes(spark, folder, deliver):
    job = DeduplicateReportsJob(spark, folder)
    deliver(job, [report(None, "Aland", 1, 1)] * 3, crash_after="table")
    resent_and_corrected = [
        report(None, "Aland", 1, 1, hour=900),
        report(None, "Aland", 1, 2),
    ]
    deliver(job, resent_and_corrected, crash_after="table")
    deduplicated_df = deliver(
        job, [report(None, "Aland", 1, 2), report(None, "Aland", 1, None)]
    )
    assert_same_rows(deduplicated_df.select("confirmed"), [(1,), (2,), (None,)])


def test_consecutive_batches_in_one_run_commit_separately(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_id in range(3):
        rows = [report("Avon", "Aland", 1, cases) for cases in range(file_id + 1)]
        pq.write_table(
            create_arrow_table("daily_reports", rows), input_dir / f"{file_id}.parquet"
        )

    job = DeduplicateReportsJob(spark, folder)
    job.run(
        stream_parquet(
            spark, str(input_dir), SCHEMAS["daily_reports"], max_files_per_batch=1
        )
    )
    assert job.table.latest().step == 2
    assert_same_rows(job.table.read().select("confirmed"), [(0,), (1,), (2,)])


def test_feed_row_contributes_to_seven_sliding_windows(spark, folder, deliver):
    job = SlidingWindowJob(spark, folder)
    deliver(
        job,
        [make_feed_row("2020-03-08", new="10"), make_feed_row("never")],
        shape="dashboard_feed",
    )
    windows_df = deliver(
        job, [make_feed_row("2020-03-03")], shape="dashboard_feed", crash_after="table"
    )
    expected = [(day(n), 1.0 * (n <= 9) + 10.0 * (n >= 8)) for n in range(3, 15)]
    assert_same_rows(windows_df.select("window_end", "new_cases"), expected)


def test_late_data_backdates_alerts_without_duplicates(spark, folder, deliver):
    job = ThresholdAlertsJob(spark, folder)
    earliest_row, *later_rows = make_daily_series("Avon", "Aland", [100, 1500, 0, 2000])
    deliver(job, later_rows[:2], shape="stored_documents", crash_after="table")
    alerts_df = deliver(
        job, [later_rows[0], later_rows[2], earliest_row], shape="stored_documents"
    )
    assert_same_rows(
        alerts_df.drop("state", "country"), [(100, day(1), 100), (1000, day(2), 1500)]
    )
    assert job.table.written_rows().count() == 3


def test_job_with_trigger_interval_stays_active(spark, aliases, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = CleanReportsJob(spark, folder, aliases)
    (query,) = job.start(
        stream_report_files(spark, str(input_dir)), interval="200 milliseconds"
    )
    try:
        write_files(tmp_path, {"03-01-2020.csv": [SIX_COLUMN_HEADER, "Avon,Aland"]})
        (tmp_path / "03-01-2020.csv").rename(input_dir / "03-01-2020.csv")
        # The first call may return after a directory listing that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive and job.table.read().count() == 1
    finally:
        query.stop()
