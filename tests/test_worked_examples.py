"""Tests for catalog queries on small synthetic inputs with hand-computed expected results."""

from datetime import date

import pytest

from panelkit.plans.catalog import discover_queries
from tests.comparing import assert_same_rows
from tests.warehouses import (
    INT_MAX,
    SIX_COLUMN_HEADER,
    make_archive_rows,
    make_census_row,
    day,
    make_feed_row,
    report,
    make_daily_series,
    write_warehouse,
)

FILE = "reports/a/03-01-2020.csv"
NA = "None Available"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: discover_queries()[query_name].run(
        spark, write_warehouse(tmp_path, tables)
    )


def alias(spelling, canonical_name):
    return {"spelling": spelling, "canonical_name": canonical_name}


def test_file_quality_profile(run):
    complete_fields = {"deaths": 0, "recovered": 0, "latitude": 1.0, "longitude": 2.0}
    rows = [
        report("", "A", 1, **complete_fields),
        *[report(None, "A", 1, -1)] * 3,
        report("S", None, 1, **complete_fields),
    ]
    rows.append(
        report(
            "S",
            "A",
            1,
            file_path="x/02-30-2020.csv",
            **complete_fields | {"longitude": None},
        )
    )
    assert_same_rows(
        run("file_quality_profile", daily_reports=rows),
        [
            (FILE, day(1), 5, 1, 3, 3, 3, 3, 2),
            ("x/02-30-2020.csv", None, 1, 1, 0, 0, 0, 1, 0),
        ],
    )


def test_duplicate_report_audit(run):
    rows = [report(None, "A", 1, INT_MAX)] * 3 + [
        report("S", "A", 1, None),
        report("S", "A", 1, -4),
    ]
    rows += [report("s", "A", 1), report("S", "A", 2)]
    assert_same_rows(
        run("duplicate_report_audit", daily_reports=rows),
        [
            (FILE, None, "A", 3, 1, 3 * INT_MAX, INT_MAX, 2 * INT_MAX),
            (FILE, "S", "A", 2, 2, -4, 0, -4),
        ],
    )


def test_stale_update_audit(run):
    timestamps = [
        "3/2/20 1:00",
        "2020-03-04T23:30-08:00",
        "3/5/2020 0:0",
        "2020-03-06T00:00",
        None,
    ]
    rows = [
        report("S", "A", 5, INT_MAX, last_update=timestamp) for timestamp in timestamps
    ]
    rows += [report("S", "B", 5), report("S", "C", 5, last_update="soon")]
    assert_same_rows(
        run("stale_update_audit", daily_reports=rows),
        [("A", day(5), 5, 1, 2, 1, 3, 2 * INT_MAX), ("B", day(5), 1, 1, 0, 0, None, 0)],
    )


def test_id_collision_audit(spark, run):
    ids_df = spark.range(300_000).selectExpr(
        "string(id) AS state", "hash(string(id), 'A', DATE '2020-03-01') AS id"
    )
    states_by_id_df = (
        ids_df.groupBy("id").agg({"state": "collect_list"}).toDF("id", "states")
    )
    colliding_id, (state_a, state_b) = (
        states_by_id_df.filter("size(states) = 2").orderBy("id").first()
    )
    # The two states' IDs collide on every date, even though one row is always gap-filled.
    rows = [
        report(state_a, "A", 1),
        report(state_b, "A", 2),
        *[report("Twice", "A", 1)] * 2,
    ]
    collisions_df = run("id_collision_audit", daily_reports=rows)
    expected = [(state, "A", day(n), 2) for state in (state_a, state_b) for n in (1, 2)]
    assert_same_rows(collisions_df.drop("id"), expected)
    assert_same_rows(
        collisions_df.filter(collisions_df.record_date == day(1)).select("id"),
        [(colliding_id,)] * 2,
    )


def test_store_reconciliation(run):
    rows = [report(state, "A", n, n) for state in ("Same", "Mixed") for n in (2, 3, 4)]
    documents = make_daily_series("Same", "A", [2, 3, 4], start=2) + make_daily_series(
        "Gone", "A", [1, None, 1], start=3
    )
    documents += make_daily_series("Mixed", "A", [0, 2, None, 4])
    rows.append(report("New", "A", 4))
    assert_same_rows(
        run("store_reconciliation", daily_reports=rows, stored_documents=documents),
        [
            ("Same", "A", 3, 0, 0, 0, None),
            ("Mixed", "A", 1, 1, 1, 1, day(1)),
            ("Gone", "A", 0, 0, 0, 2, day(3)),
            ("New", "A", 0, 0, 3, 0, day(2)),
        ],
    )


def test_csv_schema_inference(run):
    lines = make_archive_rows(
        "a.csv", ["﻿Province/State, b,c,Confirmed", "+1,1.5,,1", "99999999999,2,,1e3"]
    )
    lines += make_archive_rows("b.csv", ["Confirmed"]) + make_archive_rows(
        "c.txt", ["ignored"]
    )
    assert_same_rows(
        run("csv_schema_inference", report_lines=lines),
        [
            ("a.csv", 1, "Province/State", "integer", 2, True),
            ("a.csv", 2, " b", "decimal", 2, False),
            ("a.csv", 3, "c", "empty", 0, False),
            ("a.csv", 4, "Confirmed", "text", 2, True),
            ("b.csv", 1, "Confirmed", "empty", 0, False),
        ],
    )


def test_county_daily_deltas(run):
    rows = [
        *[report("King County, WA", "A", 1, INT_MAX)] * 2,
        report("WA", "A", 3, 5, deaths=1),
    ]
    assert_same_rows(
        run(
            "county_daily_deltas",
            daily_reports=rows,
            state_aliases=[alias("WA", "Wash")],
        ),
        [
            ("King", "Wash", "A", day(1), 2 * INT_MAX, 2 * INT_MAX, 0, 0, 0, 0),
            ("King", "Wash", "A", day(3), 0, -2 * INT_MAX, 0, 0, 0, 0),
            (NA, "Wash", "A", day(1), 0, 0, 0, 0, 0, 0),
            (NA, "Wash", "A", day(3), 5, 5, 1, 1, 0, 0),
        ],
    )


def test_latest_place_reports(run):
    rows = [report("Old", "A", 1, 90), report("Old", "A", 3, 2, deaths=3, recovered=4)]
    assert_same_rows(
        run(
            "latest_place_reports",
            daily_reports=rows + [report("Big", "A", 9, INT_MAX)] * 2,
        ),
        [
            ("Old", "A", day(1), day(3), 2, 2, 3, 4, -5, 6),
            ("Big", "A", day(9), day(9), 1, 2 * INT_MAX, 0, 0, 2 * INT_MAX, 0),
        ],
    )


def test_monthly_place_summary(run):
    daily_counts = [
        ("03-09", "7", "50"),
        ("03-02", "7", "99"),
        ("03-09", "-2", "60"),
        ("03-31", "", "n/a"),
    ]
    feed_rows = [
        make_feed_row(f"2020-{month_day}", new=new, total=total)
        for month_day, new, total in daily_counts
    ]
    feed_rows.append(make_feed_row("2020-04-01", new="x", total="x"))
    assert_same_rows(
        run("monthly_place_summary", dashboard_feed=feed_rows),
        [
            ("Aland", "", day(1), 12.0, 0.0, 7.0, day(2), 60.0),
            ("Aland", "", date(2020, 4, 1), 0.0, 0.0, None, None, None),
        ],
    )


def test_dimension_slice(run):
    feed_keys = [("2020-03-14", "Ostravel", ""), ("2020-03-01", "Quenmark", "Other")]
    feed_keys += [
        (None, "Ostravel", ""),
        ("2020-03-01", "ostravel", ""),
        ("2020-03-15", "Aland", ""),
    ]
    sliced_df = run(
        "dimension_slice", dashboard_feed=[make_feed_row(*key) for key in feed_keys]
    )
    assert_same_rows(
        sliced_df["slice_name", "record_date", "country"],
        [
            *[
                (name, day(14), "Ostravel")
                for name in ("dates", "countries", "all_three")
            ],
            *[(name, day(1), "Quenmark") for name in ("dates", "countries")],
            ("countries", None, "Ostravel"),
            ("dates", day(1), "ostravel"),
        ],
    )


def test_rolling_incidence(run):
    documents = make_daily_series("S", "A", [14, *[None] * 5, 21, 7])
    documents += [
        row | {"new_confirmed": INT_MAX}
        for row in make_daily_series("Big", "A", [1, 2])
    ]
    census = [
        make_census_row("S", "1", 700),
        make_census_row("S", "2", 70),
        make_census_row("Big", "3", 0),
    ]
    assert_same_rows(
        run(
            "rolling_incidence", stored_documents=documents, census_population=census
        ).drop("country"),
        [
            ("S", day(1), 1, 14, 2.0, 2000.0),
            ("S", day(7), 2, 21, 3.0, 3000.0),
            ("S", day(8), 2, -7, -1.0, -1000.0),
            ("Big", day(1), 1, INT_MAX, INT_MAX / 7, None),
            ("Big", day(2), 2, 2 * INT_MAX, 2 * INT_MAX / 7, None),
        ],
    )


def test_census_region_rollup(run):
    documents = (
        make_daily_series("S", "A", [20])
        + make_daily_series("S", "B", [30])
        + make_daily_series("T", "A", [50])
    )
    documents += make_daily_series("Empty", "A", [9]) + make_daily_series(
        "Unlisted", "A", [9]
    )
    census = [
        make_census_row("S", "9", 100),
        make_census_row("S", "10", 100),
        make_census_row("T", "7", 800),
        make_census_row("Empty", "8", 0),
    ]
    assert_same_rows(
        run(
            "census_region_rollup", stored_documents=documents, census_population=census
        ),
        [
            ("division", "X", "10", day(1), 2, 50, 5, 200, 25.0),
            ("division", "X", "7", day(1), 1, 50, 5, 800, 6.25),
            ("region", "X", None, day(1), 3, 100, 10, 1000, 10.0),
        ],
    )


def test_country_world_rollup(run):
    large_total = 2_000_000_000
    documents = (
        make_daily_series("S", "A", [large_total])
        + make_daily_series("T", "A", [large_total])
        + make_daily_series("S", "a", [0])
    )
    expected_metrics = (
        2 * large_total,
        2 * large_total,
        large_total // 5,
        large_total // 5,
        0,
        0,
        3_600_000_000,
        10.0,
    )
    assert_same_rows(
        run("country_world_rollup", stored_documents=documents),
        [
            ("country", "A", day(1), 2, *expected_metrics),
            ("country", "a", day(1), 1, *[0] * 7, None),
            ("world", None, day(1), 3, *expected_metrics),
        ],
    )


def test_saved_dashboard_aggregates(run):
    documents = make_daily_series("S", "A", [10, 30, 35], start=6) + make_daily_series(
        "S", "B", [1, 2, 4], start=6
    )
    aggregates_df = run(
        "saved_dashboard_aggregates", stored_documents=documents
    ).filter("country IS NULL")
    assert_same_rows(
        aggregates_df["period", "total_confirmed", "new_confirmed"],
        [
            ("day", 11, 11),
            ("day", 32, 21),
            ("day", 39, 7),
            ("week", 32, 32),
            ("week", 39, 7),
        ]
        + [("month", 39, 39), ("to_date", 39, 39)],
    )


def test_daily_top_places(run):
    documents = [
        row for n in range(10, 40) for row in make_daily_series(f"S{n}", "a", [2])
    ]
    documents += (
        make_daily_series("Z", "Z", [2])
        + make_daily_series("Top", "z", [38])
        + make_daily_series("Down", "A", [-5, -5])
    )
    assert_same_rows(
        run("daily_top_places", stored_documents=documents).drop(
            "record_date", "total_confirmed"
        ),
        [(1, "Top", "z", 38, 38.0), (2, "Z", "Z", 2, 2.0)]
        + [(n - 7, f"S{n}", "a", 2, 2.0) for n in range(10, 33)],
    )


def test_map_grid_totals(run):
    points = [
        (-0.5, 0.0),
        (-0.1, 0.9),
        (90.0, 180.0),
        (0.0, 0.0),
        (90.5, 1.0),
        (None, 1.0),
    ]
    rows = [
        report("Bad,Name", None, 1, INT_MAX, latitude=lat, longitude=lon)
        for lat, lon in points
    ]
    assert_same_rows(
        run(
            "map_grid_totals",
            daily_reports=[*rows, rows[0] | {"file_path": "undated.csv"}],
        ),
        [(day(1), -1, 0, 2, 2 * INT_MAX, 0, 0), (day(1), 89, -180, 1, INT_MAX, 0, 0)],
    )


def test_population_enrich(run):
    totals = {"Half": 1, "Tiny": -1, "Empty": 5, "half": 5}
    documents = [
        row
        for state, total in totals.items()
        for row in make_daily_series(state, "A", [total])
    ]
    census = [
        make_census_row("Half", "1", 6400),
        make_census_row("Half", "2", 64),
        make_census_row("Half", "3", 9999, sumlev="010"),
    ]
    census += [make_census_row("Tiny", "4", 10**10), make_census_row("Empty", "5", 0)]
    enriched_df = run(
        "population_enrich", stored_documents=documents, census_population=census
    )
    assert_same_rows(
        enriched_df.drop("country", "record_date", "total_confirmed"),
        [
            ("Half", 6400, 0.015625, "0.01563%"),
            ("Tiny", 10**10, -1e-8, "0.00000%"),
            ("Empty", 0, None, None),
            ("half", None, None, None),
        ],
    )


def test_default_null_coordinates(run):
    points = [(None, 0.0), (-1.0, -1.0), (float("nan"), 999.0), (None, None)]
    rows = [report(None, None, 1, latitude=lat, longitude=lon) for lat, lon in points]
    assert_same_rows(
        run("default_null_coordinates", daily_reports=rows)[
            "latitude", "longitude", "defaulted"
        ],
        [
            (-1.0, 0.0, True),
            (-1.0, -1.0, False),
            (float("nan"), 999.0, False),
            (-1.0, -1.0, True),
        ],
    )


def test_uk_country_pair(run):
    rows = [report("S", country, 1) for country in ("UK", "UK", " UK", None)]
    assert_same_rows(
        run(
            "uk_country_pair",
            daily_reports=rows,
            country_aliases=[alias(" UK", "Unused")],
        ),
        [
            *[(FILE, "UK", "United Kingdom", "UK")] * 2,
            (FILE, " UK", " UK", ""),
            (FILE, None, None, ""),
        ],
    )


def test_missing_state_rows(run):
    rows = [
        report(None, "A", 1, None),
        report(None, "a", 1),
        report(None, None, 1),
        report("", "A", 1),
    ]
    chained_aliases = [alias("A", "B"), alias("B", "C")]
    assert_same_rows(
        run("missing_state_rows", daily_reports=rows, country_aliases=chained_aliases),
        [(FILE, "A", "B", None), (FILE, "a", "a", 1), (FILE, None, None, 1)],
    )


def test_compound_state_rows(run):
    cruise_ship_state = " AB (From Diamond Princess)"
    rows = [
        report(state, None, 1)
        for state in (f"Town,{cruise_ship_state}", "a,b, c", ",", "plain", None)
    ]
    parts_df = run("compound_state_rows", daily_reports=rows)[
        "first_part",
        "second_part",
        "stripped_state",
    ]
    assert_same_rows(
        parts_df, [("Town", cruise_ship_state, " AB"), ("a", "b", "b"), ("", "", "")]
    )


def test_union_by_name_keeps_unknown_columns_in_first_seen_order(run):
    # The second path would sort first if compared in its escaped on-disk form.
    lines = make_archive_rows(
        "z/1.csv", [f"{SIX_COLUMN_HEADER},Active,FIPS", "S,C,,1,2,3,4,05"]
    )
    lines += make_archive_rows("é/2.csv", ["Tested,Latitude,FIPS", "6,7.5,08"])
    union_df = run("union_by_name", report_lines=lines)
    extra_columns = ["Active", "FIPS", "Tested"]
    assert union_df.columns == [
        *SIX_COLUMN_HEADER.split(","),
        *extra_columns,
        "Latitude",
        "file_path",
    ]

    renamed_df = run("rename_drop_columns", report_lines=lines)
    assert renamed_df.columns == [
        "State",
        "Country",
        "LastUpdateTimestamp",
        *union_df.columns[3:9],
        "file_path",
    ]
    first_row = "S", "C", None, "1", "2", "3", "4", "05", None, "z/1.csv"
    assert_same_rows(renamed_df, [first_row, (*[None] * 7, "08", "6", "é/2.csv")])


def test_schema_drift_archive_keeps_column_names_distinct(run):
    lines = make_archive_rows(
        "1.csv", ["", "a,A,,line_no,a,`x.y`", "1,2,3,4,5,6,7", ",,"]
    )
    assert_same_rows(
        run(
            "schema_drift_archive_job",
            report_lines=lines + make_archive_rows("0.csv", ["unused"]),
        ),
        [
            ("1.csv", 3, *cell)
            for cell in zip(range(2, 6), ["a", "A", "line_no", "`x.y`"], "1246")
        ],
    )


def test_wide_time_series(run):
    documents = make_daily_series(
        ' "S", ', "", [0, None, None, -20]
    ) + make_daily_series("T", "A", [5], start=2)
    assert_same_rows(
        run("wide_time_series_job", stored_documents=documents).drop("total_recovered"),
        [
            (' "S", ', "", day(1), 1, 0, 0),
            (' "S", ', "", day(2), 2, None, None),
            (' "S", ', "", day(4), 3, -20, -2),
            ("T", "A", day(1), 1, None, None),
            ("T", "A", day(2), 2, 5, 0),
            ("T", "A", day(4), 3, None, None),
        ],
    )


def test_reproduction_numbers(run):
    documents = make_daily_series("Dip", "A", [25, 0, None, 75]) + make_daily_series(
        "Steady", "A", range(3, 49, 3)
    )
    result_df = run("reproduction_numbers", stored_documents=documents).drop("country")
    assert_same_rows(
        result_df.filter("state = 'Dip' OR record_date = '2020-03-16'"),
        [
            ("Dip", day(2), 25, 1.0, 25.0),
            ("Dip", day(4), 75, 6.0, 12.5),
            ("Steady", day(16), 21, 21.0, 1.0),
        ],
    )
