"""Tests for column expressions, using explicit cases and Python's parsers as references."""

import csv
import io
from datetime import UTC, date, datetime, timedelta
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit.functions import dates, geo, numbers, paths, places, text, update_times
from panelkit.functions.ids import document_id, export_id


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper that checks a column function against an {input: expected} dict."""

    def assert_cases(column_func, cases: dict) -> None:
        input_df = spark.createDataFrame(pa.table({"value": list(cases)}))
        results = input_df.select(column_func(F.col("value"))).toArrow()[0].to_pylist()
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_file_date_requires_exact_file_name_and_valid_date(check):
    valid_paths = ["02-29-2020.csv", "a/b/02-29-2020.csv", "州/02-29-2020.csv"]
    invalid_paths = [
        "notes.csv",
        "02-29-2021.csv",
        "2-29-2020.csv",
        "x02-29-2020.csv",
        "",
    ]
    invalid_paths += [
        "02-29-2020.csv\n",
        "02-29-2020.csv/x",
        "02-29-2020 (1).csv",
        "01-01-0000.csv",
    ]
    invalid_paths += ["州02-29-2020.csv"]
    check(
        paths.file_date,
        dict.fromkeys(valid_paths, date(2020, 2, 29)) | dict.fromkeys(invalid_paths),
    )


def test_file_stem_and_folder(check):
    check(paths.file_stem, {"a.b/c.d.csv": "c.d", "a.b/plain": "plain"})
    check(paths.file_folder, {"a/b/c.csv": "a/b", "c.csv": "", "/c.csv": ""})


def test_parse_update_time_preserves_wall_clock_time(check):
    check(
        update_times.parse_update_time,
        {
            "1/22/20 7:5": datetime(2020, 1, 22, 7, 5),
            "1/22/99 17:00": datetime(2099, 1, 22, 17),
            "01/22/2020 17:00": datetime(2020, 1, 22, 17),
            # This time falls in a DST gap in the session time zone.
            "3/8/20 2:30": datetime(2020, 3, 8, 2, 30),
            "2020-03-01T10:00Z": datetime(2020, 3, 1, 10),
            "2020-03-01T10:00:00+02:00": datetime(2020, 3, 1, 10),
            "2020-03-01T10:00:00.123456789": datetime(2020, 3, 1, 10, 0, 0, 123456),
            "2020-03-01 10:00:00": None,
            "2020-03-01T10:00:60": None,
            "2020": None,
        },
    )


def test_update_time_validation_matches_python_datetime(check):
    cases = {}
    times = [(0, 0), (23, 59), (24, 0), (9, 60)]
    years = (2000, 2020, 2021)
    for year, month, day, (hour, minute) in product(years, range(14), range(33), times):
        try:
            is_invalid = not datetime(year, month, day, hour, minute)
        except ValueError:
            is_invalid = True
        cases[f"{month}/{day}/{year} {hour}:{minute}"] = is_invalid
        cases[f"{month:02}/{day}/{year % 100:02} {hour:02}:{minute:02}"] = is_invalid
        cases[f"{year}-{month:02}-{day:02}T{hour:02}:{minute:02}:07"] = is_invalid
    check(update_times.is_bad_update_time, cases)


def test_update_time_default_applies_only_to_nulls(spark, check):
    as_of = datetime(2020, 3, 8, 2, 30)
    check(
        lambda value: update_times.update_time_or_default(value, as_of),
        {None: as_of, "soon": None},
    )

    default_col = update_times.update_time_or_default(F.lit(None).cast("string"))
    timestamp = spark.range(1).select(default_col).first()[0]
    assert abs(timestamp - datetime.now(UTC).replace(tzinfo=None)) < timedelta(
        minutes=5
    )


def test_date_truncation_and_iso_parsing(check):
    sunday = date(2020, 3, 1)
    check(
        dates.week_start,
        {
            sunday: sunday,
            date(2020, 3, 7): sunday,
            date(2020, 1, 1): date(2019, 12, 29),
        },
    )
    check(dates.month_start, {date(2020, 2, 29): date(2020, 2, 1), None: None})
    check(
        dates.parse_iso_date,
        {"2020-03-01": sunday, "2020-3-1": None, "2020-02-30": None},
    )


def test_number_parsers(check):
    check(
        numbers.parse_int,
        {"+7": 7, "-007": -7, "12.0": None, " 1": None, "2147483648": None},
    )
    check(
        numbers.parse_plain_decimal,
        {"12.0": 12, "3000000000": 3e9, "1e1": None, "1,204": None},
    )
    check(
        numbers.parse_feed_count, {None: 0, " ": 0, " 12 ": 12, ".5": 0.5, "1.2e1": 12}
    )
    check(numbers.parse_feed_count, dict.fromkeys(["n/a", "NaN", "1e999"]))
    check(
        numbers.parse_leading_number,
        {"12.5N": 12.5, " -3e": -3, "N12": 0, "": 0, None: 0},
    )


def test_percent_label_rounds_half_away_from_zero(check):
    check(
        numbers.percent_label,
        {
            0.0125: "0.01250%",
            0.015625: "0.01563%",
            -0.015625: "-0.01563%",
            -1e-9: "0.00000%",
            1234567.0: "1234567.00000%",
            None: None,
        },
    )


def test_loose_state_preserves_whitespace(check):
    check(
        places.loose_state,
        {
            "Omaha, NE (From Diamond Princess)": " NE",
            "Hubei": "Hubei",
            "a,,c": "",
            None: None,
        },
    )


def test_grid_cell_clamps_at_pole_and_wraps_at_antimeridian(check):
    check(
        lambda value: geo.grid_cell(value, value)[0],
        {-0.5: -1, 0.0: 0, 90.0: 89, -90.0: -90},
    )
    check(
        lambda value: geo.grid_cell(value, value)[1],
        {179.9: 179, 180.0: -180, -180.0: -180},
    )


@settings(max_examples=10)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=6), min_size=1, max_size=6), min_size=20
    )
)
def test_csv_cells_round_trips_python_csv_writer_output(check, records):
    def to_csv_line(cells: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(cells)
        return buffer.getvalue()

    check(text.csv_cells, {to_csv_line(cells): cells for cells in records})


def test_csv_cells_parses_very_long_quoted_field(check):
    check(text.csv_cells, {'a,"' + 'x""' * 50_000 + '"': ["a", 'x"' * 50_000]})


def test_ids_are_stable(spark):
    keys_df = spark.createDataFrame(
        [
            ("Washington", "United States", date(2020, 3, 1)),
            ("Washingto", "nUnited States", date(2020, 3, 1)),
        ],
        "state string, country string, record_date date",
    )
    original_ids, shifted_ids = keys_df.select(export_id(), document_id()).collect()
    assert original_ids[0] == -534316106
    assert original_ids[1] != shifted_ids[1]
