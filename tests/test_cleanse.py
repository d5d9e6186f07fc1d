"""Tests for location normalization and row validation. The invalid rows are synthetic."""

import pytest
from pyspark.errors import PySparkException

from panelkit.operators import cleanse
from panelkit.sources.aliases import Aliases
from tests.comparing import assert_same_rows
from tests.warehouses import day, create_table_df, report

UNKNOWN = "None Available"

# Raw state and country, followed by the expected country, state and county.
LOCATION_CASES = [
    (None, None, UNKNOWN, UNKNOWN, UNKNOWN),
    ("King County, WA", "US", "United States", "Washington", "King"),
    ("Toronto, ON", "Canada", "Canada", "ON", "Toronto"),
    ("Washington, D.C.", "US", "United States", "D.C.", "Washington"),
    (
        "Omaha, NE (From Diamond Princess)",
        "X",
        "X",
        "NE (From Diamond Princess)",
        "Omaha",
    ),
    ("\tAustin, TX, USA", "US", "United States", "Texas", "Austin"),
    ("From Diamond Princess", "Australia", "Australia", "Diamond Princess", UNKNOWN),
    ("WA", "Australia", "Australia", "Washington", UNKNOWN),
    (None, "UK", "United Kingdom", "UK", UNKNOWN),
    (None, "Viet Nam", "Vietnam", "Vietnam", UNKNOWN),
    (None, "us", "us", "us", UNKNOWN),
    ("", "US", "United States", "", UNKNOWN),
    ("Hubei", None, None, None, None),
    ("Austin,TX", "US", None, None, None),
    ("Austin, ", "US", None, None, None),
]

INVALID_REPORTS = {
    "no_file_date": report("Austin,TX", None, 1, file_path="notes.csv"),
    "state_without_country": report("Austin,TX", None, 2, last_update="soon"),
    "bad_compound_place": report("Austin,TX", "US", 3, last_update="soon"),
    "bad_update_time": report("Austin, TX", "US", 4, last_update="2/30/20 1:00"),
}


def test_resolves_raw_locations(spark, aliases):
    reports_df = create_table_df(
        spark, "daily_reports", [report(*case[:2], 1) for case in LOCATION_CASES]
    )
    expected = [(*case, case[2] is not None, 1) for case in LOCATION_CASES]
    assert_same_rows(cleanse.resolve_raw_locations(reports_df, aliases), expected)


def test_aliases_are_not_chained(spark):
    chained_aliases = Aliases.of(spark, countries={"A": "B", "B": "C"}, states={})
    reports_df = create_table_df(spark, "daily_reports", [report(None, "A", 1)])
    assert_same_rows(
        cleanse.clean_report_rows(reports_df, chained_aliases).select(
            "state", "country"
        ),
        [("B", "B")],
    )


def test_rows_are_accepted_or_rejected_with_first_validation_error(spark, aliases):
    valid_report = report("Hubei", "Mainland China", 5, -1, latitude=999.0)
    reports_df = create_table_df(
        spark, "daily_reports", [*INVALID_REPORTS.values(), valid_report, valid_report]
    )

    rejected_df = cleanse.rejected(reports_df).select("reason", "file_path")
    assert_same_rows(
        rejected_df,
        [(reason, row["file_path"]) for reason, row in INVALID_REPORTS.items()],
    )
    clean_df = cleanse.clean_report_rows(reports_df, aliases, strict=False)
    assert_same_rows(
        clean_df.select("record_date", "country", "confirmed", "deaths"),
        [(day(5), "China", -1, 0)] * 2,
    )


@pytest.mark.parametrize("reason", INVALID_REPORTS)
def test_strict_mode_raises_with_file_and_reason_despite_column_pruning(
    spark, aliases, reason
):
    reports_df = create_table_df(
        spark, "daily_reports", [report("Hubei", "China", 1), INVALID_REPORTS[reason]]
    )
    with pytest.raises(
        PySparkException, match=f"{INVALID_REPORTS[reason]['file_path']}: {reason}"
    ):
        cleanse.clean_report_rows(reports_df, aliases).count()
