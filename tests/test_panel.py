"""Tests for panel gap filling and daily increments."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from panelkit.operators import panel
from panelkit.operators.axis import date_axis, densify_over_axis
from panelkit.operators.cleanse import clean_report_rows
from panelkit.operators.panel_audits import (
    find_negative_increments,
    find_reporting_gaps,
)
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.warehouses import INT_MAX, day, create_table_df, report

# Avon is missing day 2, day 4 has no reports, and Bree reports only on day 2.
REPORTS_WITH_GAPS = [
    report("Avon", "Aland", 1, 3),
    report("Bree", "Aland", 2, 1),
    report("Avon", "Aland", 3, 8),
    report("Avon", "Aland", 5, 7),
]


@pytest.fixture(scope="module")
def totals_of(spark, aliases):
    return lambda rows: panel.aggregate_daily_totals(
        clean_report_rows(create_table_df(spark, "daily_reports", rows), aliases)
    )


def test_delta_panel_zero_fills_gaps_and_omits_dates_without_files(totals_of):
    deltas_df = panel.build_delta_panel(totals_of(REPORTS_WITH_GAPS)).filter(
        "state = 'Avon'"
    )
    assert_same_rows(
        deltas_df.select("record_date", "total_confirmed", "new_confirmed"),
        [(day(1), 3, 3), (day(2), 0, -3), (day(3), 8, 8), (day(5), 7, -1)],
    )


def test_forward_fill_uses_latest_report_for_each_calendar_day(totals_of):
    filled_df = (
        panel.forward_fill_totals(totals_of(REPORTS_WITH_GAPS))
        .filter("state = 'Avon'")
        .orderBy("record_date")
    )
    actual = [
        (row.as_of_date.day, row.total_confirmed, row.new_confirmed)
        for row in filled_df.collect()
    ]
    assert actual == [(1, 3, 3), (1, 3, 0), (3, 8, 5), (3, 8, 0), (5, 7, -1)]


def test_audits_report_gaps_and_causes_of_negative_increments(totals_of):
    assert_same_rows(
        find_reporting_gaps(totals_of(REPORTS_WITH_GAPS)).drop("country"),
        [("Avon", day(2), day(2), 1, 3, 8), ("Bree", day(3), day(5), 2, 1, None)],
    )
    decreases_df = find_negative_increments(
        panel.densify_with_previous(totals_of(REPORTS_WITH_GAPS))
    )
    assert_same_rows(
        decreases_df.select("state", "record_date", "cause"),
        [
            ("Avon", day(2), "missing_report"),
            ("Avon", day(5), "revised_down"),
            ("Bree", day(3), "missing_report"),
        ],
    )


counts = st.one_of(st.none(), st.integers(-5, 50), st.just(INT_MAX))
report_strategy = st.builds(
    report,
    st.sampled_from(["Avon", "avon", "", "Bree"]),
    st.sampled_from(["Aland", "Borea"]),
    st.sampled_from([-4000, 1, 2, 3, 9, 50_000]),
    counts,
    feed=st.sampled_from("ab"),
    deaths=counts,
)


@settings(max_examples=6)
@given(st.lists(report_strategy, min_size=8, max_size=60))
def test_delta_panel_matches_brute_force(totals_of, rows):
    expected = brute_force.delta_panel(rows)
    assert_same_rows(panel.build_delta_panel(totals_of(rows)), expected)


def test_place_date_grid_matches_delta_panel_keys(totals_of):
    expected = brute_force.delta_panel(REPORTS_WITH_GAPS)
    assert_same_rows(
        panel.build_place_date_grid(totals_of(REPORTS_WITH_GAPS)),
        [row[:3] for row in expected],
    )


def test_densify_treats_null_key_as_its_own_series(spark):
    readings_df = spark.createDataFrame(
        [(None, day(1), 5), ("a", day(2), 6)],
        "site string, record_date date, reading int",
    )
    assert_same_rows(
        densify_over_axis(readings_df, date_axis(readings_df), keys=["site"]).drop(
            "reported"
        ),
        [
            (None, day(1), 5),
            (None, day(2), None),
            ("a", day(1), None),
            ("a", day(2), 6),
        ],
    )


def test_downcast_counts_flags_or_raises_on_int32_overflow(totals_of):
    rows = [
        report("Avon", "Aland", 1, INT_MAX, deaths=1),
        report("Bree", "Aland", 1, INT_MAX),
    ]
    totals_df = totals_of([*rows, rows[0]])
    flagged_df = panel.downcast_counts(totals_df, strict=False)
    assert_same_rows(
        flagged_df.select("state", "confirmed", "deaths", "overflow"),
        [("Avon", None, 2, True), ("Bree", INT_MAX, 0, False)],
    )
    with pytest.raises(PySparkException, match="does not fit 32 bits.*Avon"):
        panel.downcast_counts(totals_df).count()
    assert panel.downcast_counts(totals_of(rows)).count() == 2
