"""Tests for dashboard views, rollups and audits on inputs small enough to verify by hand."""

from datetime import date

import pytest

from panelkit.models.doubling import compute_doubling_times
from panelkit.operators import dashboard, file_audits, panel_audits, rollups
from panelkit.operators.series import detect_anomalies
from tests.comparing import assert_same_rows
from tests.warehouses import (
    day,
    make_feed_row,
    create_table_df,
    report,
    make_daily_series,
)


@pytest.fixture(scope="module")
def records(spark):
    return lambda rows: dashboard.parse_feed(
        create_table_df(spark, "dashboard_feed", rows)
    )


@pytest.fixture(scope="module")
def avon(spark):
    return lambda totals: create_table_df(
        spark, "stored_documents", make_daily_series("Avon", "Aland", totals)
    )


def test_listing_selects_latest_records_before_sorting(records):
    totals = [
        ("2020-03-01", "999"),
        ("2020-03-02", "4"),
        ("2020-03-03", "1"),
        ("2020-03-03", "x"),
    ]
    listing_df = dashboard.build_listing(
        records([make_feed_row(d, total=total) for d, total in totals]), count=3
    )
    assert [
        (row.rowNo, row.Date, row.percentOfPopulation) for row in listing_df.collect()
    ] == [
        (1, "2020-03-02", "0.05000%"),
        (2, "2020-03-03", "0.01250%"),
        (3, "2020-03-03", None),
    ]


def test_facet_ignores_its_own_filter(records):
    rows = [make_feed_row("2020-03-01", new="1"), make_feed_row("2020-03-02", new="10")]
    rows.append(make_feed_row("2020-03-01", "Borea", "Bree", new="100"))
    selection = dashboard.FilterSelection(dates=(day(1), day(1)), countries=["Aland"])
    assert_same_rows(
        dashboard.compute_linked_facets(records(rows), selection).select(
            "facet_value", "new_cases"
        ),
        [
            ("2020-03-01", 1.0),
            ("2020-03-02", 10.0),
            ("Aland", 1.0),
            ("Borea", 100.0),
            ("", 1.0),
            ("Bree", 0.0),
        ],
    )


def test_week_over_week_change_requires_consecutive_weeks(records):
    cases = [
        ("2019-12-30", "2"),
        ("2020-01-04", "2"),
        ("2020-01-05", "5"),
        ("2020-01-19", "9"),
    ]
    weekly_df = dashboard.aggregate_weekly_by_country(
        records([make_feed_row(d, new=new) for d, new in cases])
    )
    assert_same_rows(
        weekly_df.select("week_start", "days_covered", "change_percent"),
        [
            (date(2019, 12, 29), 2, None),
            (date(2020, 1, 5), 1, 25.0),
            (date(2020, 1, 19), 1, None),
        ],
    )


def test_tied_countries_share_a_rank(records):
    rows = [
        make_feed_row("2020-03-01", country, total=total)
        for country, total in zip("ABC", "552")
    ]
    rows.append(make_feed_row("2020-03-01", "D", total="9", country_population_2018=""))
    ranks_df = dashboard.rank_countries(records(rows)).select("country", "country_rank")
    assert_same_rows(ranks_df, [("A", 1), ("B", 1), ("C", 3), ("D", None)])


def test_increments_are_checked_only_between_consecutive_days(records):
    totals = [(1, "5"), (2, "6"), (3, "9"), (5, "20")]
    feed_df = records(
        [
            make_feed_row(str(day(day_no)), new="1", total=total)
            for day_no, total in totals
        ]
    )
    inconsistent_df = panel_audits.find_inconsistent_increments(feed_df).drop(
        "country", "state"
    )
    assert_same_rows(inconsistent_df, [(day(3), "cases", 1.0, 3.0)])


def test_file_is_on_time_until_end_of_next_day(spark):
    arrivals = [(1, 23), (1, 23), (1, 90), (3, 24)]
    rows = [report("Avon", "Aland", day_no, hour=hour) for day_no, hour in arrivals]
    calendar_df = file_audits.build_delivery_calendar(
        create_table_df(spark, "daily_reports", rows)
    )
    assert_same_rows(
        calendar_df.select("record_date", "deliveries", "status"),
        [(day(1), 2, "on_time"), (day(2), 0, "missing"), (day(3), 1, "late")],
    )


def test_doubling_time_uses_latest_half_total_even_after_decrease(avon):
    doubling_df = compute_doubling_times(avon([2, 4, 9, 3, 0, 7])).select(
        "record_date", "half_total", "doubling_days"
    )
    assert_same_rows(
        doubling_df.dropna(), [(day(2), 2, 1), (day(3), 4, 1), (day(6), 3, 2)]
    )


def test_backlog_spike_is_detected_as_anomaly(avon):
    totals = [10 * day_no + 500 * (day_no >= 6) for day_no in range(1, 12)]
    anomalies_df = detect_anomalies(avon(totals)).drop("state", "country")
    assert_same_rows(anomalies_df, [(day(6), 510, 10.0, 0.0, 500.0)])


def test_aligned_curve_continues_after_dropping_below_threshold(avon):
    curve_df = rollups.align_outbreak_curves(avon([99, 200, None, 50])).select(
        "day_no", "growth_multiple"
    )
    assert_same_rows(curve_df, [(0, 1.0), (2, 0.25)])
