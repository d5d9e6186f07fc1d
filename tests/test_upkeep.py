"""Tests for revisions, republishing and backfills, including crash recovery."""

from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from panelkit.jobs.backfill import Backfill
from panelkit.jobs.republish import Republisher
from panelkit.jobs.totals_merge import LedgeredTotals, TotalsTable
from panelkit.operators.revisions import build_change_feed, build_version_history
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.stopping import SimulatedCrash, stopped_at_commit
from tests.warehouses import day, create_table_df, report

INITIAL_REPORTS = [
    report("Avon", "Aland", 1, 1),
    report("Avon", "Aland", 2, 2),
    report("Avno", "Aland", 2, 3),
    report("Avon", "Aland", 2, 10, feed="b"),
    report("Avon", "Aland", 3, 20),
]
# A typo correction, a stale delivery older than the current version, and a late-arriving file.
REVISIONS = [
    report("Avon", "Aland", 2, 5, hour=6),
    report("Avon", "Aland", 3, 99, hour=-6),
    report("Bree", "Aland", 4, 7, hour=200),
]
LATEST_REPORTS = [
    INITIAL_REPORTS[0],
    INITIAL_REPORTS[3],
    INITIAL_REPORTS[4],
    REVISIONS[0],
    REVISIONS[2],
]


@pytest.fixture
def reports(spark):
    return lambda rows: create_table_df(spark, "daily_reports", rows)


def test_republish_can_be_retried_after_crash(spark, aliases, reports, tmp_path):
    job = Republisher(spark, str(tmp_path), aliases)
    job.publish(reports(INITIAL_REPORTS), run_no=1)
    with pytest.raises(SimulatedCrash), stopped_at_commit("store"):
        job.refresh(reports(INITIAL_REPORTS), reports(REVISIONS), run_no=2)
    assert_same_rows(
        job.store.read().drop("run_no"), brute_force.delta_panel(INITIAL_REPORTS)
    )

    assert job.refresh(reports(INITIAL_REPORTS), reports(REVISIONS), run_no=2)
    assert not job.publish(reports(INITIAL_REPORTS), run_no=1)
    orphaned_rows = [
        (*row, 1)
        for row in brute_force.delta_panel(INITIAL_REPORTS)
        if row[0] == "Avno"
    ]
    refreshed_rows = [(*row, 2) for row in brute_force.delta_panel(LATEST_REPORTS)]
    assert_same_rows(job.store.read(), refreshed_rows + orphaned_rows)
    assert len(job.store.latest().segments) == 1


def read_confirmed_totals(totals):
    return totals.table.read().select("state", "record_date", "confirmed")


def test_merge_is_idempotent_and_rewrites_only_affected_dates(
    spark, aliases, reports, tmp_path
):
    totals = TotalsTable(spark, str(tmp_path), aliases)
    assert totals.merge(reports=reports(INITIAL_REPORTS)) and totals.merge(
        revisions=reports(REVISIONS)
    )
    assert not totals.merge(
        reports=reports(INITIAL_REPORTS), revisions=reports(REVISIONS)
    )

    unchanged_rows = [("Avon", day(1), 1), ("Avon", day(3), 20), ("Bree", day(4), 7)]
    assert_same_rows(
        read_confirmed_totals(totals), [*unchanged_rows, ("Avon", day(2), 15)]
    )
    latest_segment = pq.read_table(
        tmp_path / "totals/segments" / totals.table.latest().segments[-1]
    )
    assert sorted(latest_segment["record_date"].to_pylist()) == [
        day(2),
        day(2),
        day(3),
        day(4),
    ]

    assert totals.merge(
        revisions=reports([report("Avon", "Aland", 2, 11, feed="b", hour=7)])
    )
    assert_same_rows(
        read_confirmed_totals(totals), [*unchanged_rows, ("Avon", day(2), 16)]
    )


def test_merge_does_not_read_unaffected_month_partitions(
    spark, aliases, reports, tmp_path
):
    totals = TotalsTable(spark, str(tmp_path), aliases)
    old_report = report("Avon", "Aland", 1, 3, file_path="reports/a/06-01-2019.csv")
    totals.merge(reports=reports([old_report, *INITIAL_REPORTS]))
    old_partition_files = list(tmp_path.glob("*/segments/*/month=2019-06/*.parquet"))
    for file in old_partition_files:
        file.write_bytes(b"spoilt on purpose, so that any read of it fails")

    assert len(old_partition_files) == 2
    assert totals.merge(reports=reports([*INITIAL_REPORTS, *REVISIONS]))
    assert not totals.merge(reports=reports(REVISIONS))


@pytest.mark.parametrize("stop", ["entries", "totals", "ledger"])
def test_ledger_and_totals_are_consistent_after_merge_retry(
    spark, aliases, reports, tmp_path, stop
):
    revisions_df = reports(
        [*REVISIONS, *[report("Avon", "Aland", 1, file_path="undated.csv")] * 2]
    )
    totals = LedgeredTotals(spark, str(tmp_path), aliases)
    totals.merge(reports=reports(INITIAL_REPORTS))
    with pytest.raises(SimulatedCrash), stopped_at_commit(stop):
        totals.merge(revisions=revisions_df)
    LedgeredTotals(spark, str(tmp_path), aliases).merge(revisions=revisions_df)

    expected = [
        ("Avon", day(1), 1),
        ("Avon", day(2), 15),
        ("Avon", day(3), 20),
        ("Bree", day(4), 7),
    ]
    assert_same_rows(read_confirmed_totals(totals), expected)
    assert_same_rows(
        totals.ledger.read().filter("run_no > 1").drop("file_path", "received_at"),
        [
            (2, day(2), "replaced", 1, 0, 1, 15),
            (2, day(3), "ignored", 1, 0, 1, 20),
            (2, day(4), "added", 1, 0, 1, 7),
            (2, None, "added", 2, 2, 0, 0),
        ],
    )
    assert_same_rows(totals.quarantine().select("reason"), [("no_file_date",)] * 2)


def random_deliveries(seed):
    """Return random (initial, revision, current) rows; revisions add or remove places and dates."""
    rng = Random(seed)
    initial_rows = [
        report(rng.choice("ABCDE"), "Aland", n, n % 3)
        for n in rng.choices(range(9), k=12)
    ]
    states = [*"ABF", "Bad,Row", "Bad,Row"]
    revisions = [
        report(rng.choice(states), "Aland", n, hour=1) for n in rng.sample(range(9), 4)
    ]
    revised_paths = {row["file_path"] for row in revisions}
    unchanged_rows = [
        row for row in initial_rows if row["file_path"] not in revised_paths
    ]
    return (
        initial_rows,
        revisions,
        unchanged_rows + [row for row in revisions if "," not in row["province_state"]],
    )


@pytest.mark.parametrize(
    ("first", "revisions", "current"),
    [
        (INITIAL_REPORTS, REVISIONS, LATEST_REPORTS),
        *map(random_deliveries, range(5)),
    ],
)
def test_applying_change_feed_produces_revised_panel(
    aliases, reports, first, revisions, current
):
    panel = {row[:3]: row[3:] for row in brute_force.delta_panel(first)}
    for change in build_change_feed(
        reports(first), reports(revisions), aliases
    ).collect():
        assert (panel.pop(change[:3], None) is None) == (change.change_type == "insert")
        if change.change_type != "delete":
            panel[change[:3]] = change[4:10]
    actual = [key + counts for key, counts in panel.items()]
    assert_same_rows(actual, brute_force.delta_panel(current))


def test_change_feed_is_empty_for_unchanged_redelivery(aliases, reports):
    redelivered_df = reports([report("Avon", "Aland", 1, 1, hour=9)])
    assert (
        build_change_feed(reports(INITIAL_REPORTS), redelivered_df, aliases).collect()
        == []
    )


def test_history_adds_version_for_each_update_and_reinsert(aliases, reports):
    deliveries = [("Avon", 0), ("Avon", 0), ("Bad,Row", 0), ("Avon", 0), ("Avon", 4)]
    rows = [
        report(state, "Aland", 1, cases, hour=hour)
        for hour, (state, cases) in enumerate(deliveries)
    ]
    history_df = build_version_history(reports(rows), aliases).select(
        "valid_from", "valid_to", "confirmed"
    )
    times = [datetime(2020, 3, 2, hour) for hour in range(5)]
    assert_same_rows(
        history_df,
        [(times[0], times[2], 0), (times[3], times[4], 0), (times[4], None, 4)],
    )


def test_backfill_resumes_and_commits_each_month_atomically(
    spark, aliases, reports, tmp_path
):
    # Reports cover March, April and June; Bree first appears in June.
    rows = [report("Avon", "Aland", n, n) for n in (1, 31, 32, 100)]
    rows.append(report("Bree", "Aland", 101))
    source_df = reports([*rows, report("Stateless", None, 1)])
    expected = [(row[2].replace(day=1), *row) for row in brute_force.delta_panel(rows)]

    def create_backfill():
        return Backfill(spark, str(tmp_path))

    assert create_backfill().run(source_df, aliases, max_months=1) == [date(2020, 3, 1)]
    with pytest.raises(SimulatedCrash), stopped_at_commit("panel"):
        create_backfill().run(source_df, aliases)
    assert_same_rows(
        create_backfill().table.read(), [row for row in expected if row[0].month == 3]
    )

    assert create_backfill().run(source_df, aliases) == [
        date(2020, 4, 1),
        date(2020, 6, 1),
    ]
    assert create_backfill().run(source_df, aliases) == []
    assert_same_rows(create_backfill().table.read(), expected)
    assert len(pq.read_table(create_backfill().quarantine)) == 1
