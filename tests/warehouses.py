"""Builders for small test tables. All rows are synthetic, and malformed rows are intentional."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkit.sources.warehouse import SCHEMAS

INT_MAX = 2**31 - 1
FIRST_DAY = date(2020, 3, 1)
SIX_COLUMN_HEADER = (
    "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
)
EIGHT_COLUMN_HEADER = f"{SIX_COLUMN_HEADER},Latitude,Longitude"


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2020-03-01."""
    return FIRST_DAY + timedelta(days=number - 1)


def report(
    state, country, day_no: int, confirmed=1, *, feed="a", hour=0, **cells
) -> dict:
    """Build a row of the ``day_no`` report file, received ``hour`` hours into the next day."""
    return {
        "file_path": f"reports/{feed}/{day(day_no):%m-%d-%Y}.csv",
        "received_at": datetime(2020, 3, 1) + timedelta(days=day_no, hours=hour),
        "province_state": state,
        "country_region": country,
        "confirmed": confirmed,
        **cells,
    }


def make_daily_series(
    state: str, country: str, totals: Sequence[int | None], start: int = 1
) -> list[dict]:
    """Build stored documents for consecutive days, skipping days whose total is None."""
    documents, previous_total = [], 0
    for day_no, total in enumerate(totals, start):
        if total is not None:
            confirmed = {
                "total_confirmed": total,
                "new_confirmed": total - previous_total,
            }
            deaths = {
                "total_deaths": total // 10,
                "new_deaths": total // 10 - previous_total // 10,
            }
            key_fields = {
                "record_date": day(day_no),
                "state": state,
                "country": country,
            }
            recovered = {"total_recovered": 0, "new_recovered": 0}
            documents.append(key_fields | confirmed | deaths | recovered)
            previous_total = total
    return documents


def make_archive_rows(path: str, lines: Sequence[str]) -> list[dict]:
    return [
        {"file_path": path, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]


def make_feed_row(
    report_date, country="Aland", state="", new="1", total="1", **cells
) -> dict:
    return {
        "report_date": report_date,
        "country_or_region": country,
        "province_or_state": state,
        "daily_new_cases": new,
        "running_total_cases": total,
        "country_population_2018": "8000",
        **cells,
    }


def create_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with a warehouse table's schema, filling missing fields with null."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_files(output_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def write_warehouse(
    output_dir: Path,
    rows_by_table: Mapping[str, Sequence[dict]],
    base: Path | None = None,
) -> str:
    """Write every table as Parquet, appending the given rows to any from the ``base`` warehouse."""
    for table_name in SCHEMAS:
        table = create_arrow_table(table_name, rows_by_table.get(table_name, []))
        if base is not None:
            base_table = pq.read_table(base / f"{table_name}.parquet").cast(
                table.schema
            )
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


EDGE_CASE_NAMES = [
    "",
    " ",
    " pad ",
    "007",
    "1e3",
    "2020-03-01",
    "null",
    'say "hi"',
    '"',
    "back\\slash",
]
EDGE_CASE_NAMES += [
    "#hash",
    "Zürich",
    "州",
    "😀",
    "￮",
    "x" * 700,
    "two\nlines",
    "tab\t",
    "it's",
]

EDGE_CASE_COMPOUND_NAMES = [
    "Town,AB",
    "Town, ",
    ", AB",
    "Town, , AB",
    "a,b, c",
    "Town, AB, X",
    "Town,  AB",
    ",",
]
EDGE_CASE_COMPOUND_NAMES += [
    "\t County Town County\t, QQ",
    "Town, AB (From Diamond Princess)",
    "CouCountynty, AB",
]

EDGE_CASE_UPDATE_TIMES = [
    "3/8/20 2:30",
    "1/22/99 7:5",
    "2/29/00 0:00",
    "2/29/1900 0:00",
    "2/30/20 1:00",
]
EDGE_CASE_UPDATE_TIMES += [
    "1/1/20 24:00",
    "1/1/020 1:00",
    "0/1/20 1:00",
    "1/1/20 1:60",
    "1/1/0000 1:00",
    "",
]
EDGE_CASE_UPDATE_TIMES += [
    "2020-03-08T02:30",
    "2020-03-01T10:00Z",
    "2020-03-01T23:59:59.999999999-08:00",
]
EDGE_CASE_UPDATE_TIMES += [
    "2020-03-01T10:00:60",
    "2020-03-01T24:00",
    "2020-03-01T10:00:00.",
    "2020-03-01",
]
EDGE_CASE_UPDATE_TIMES += [
    "2020-03-01T10:00\n",
    " 1/1/20 1:00",
    "٣/1/20 1:00",
    "9999-12-31T23:59",
    "2020",
]
EDGE_CASE_UPDATE_TIMES += [
    "2020-03-01T10:00:00.1234567890",
    "2020-03-01 10:00:00",
    "2020-03-01T10:00.5",
]

EDGE_CASE_PATHS = [
    "03-02-2020.csv",
    "/03-02-2020.csv",
    "a/b/c/02-29-2020.csv",
    "a/02-30-2020.csv",
    "",
]
EDGE_CASE_PATHS += [
    "a/x03-02-2020.csv",
    "a/03-02-2020.CSV",
    "a/03-02-2020.csv/",
    "a/03-02-0000.csv",
]
EDGE_CASE_PATHS += [
    "a/3-2-2020.csv",
    "a/03-02-2020xcsv",
    "é+ %20*?[{:=/03-02-2020.csv",
    "a//03-02-2020.csv",
]
EDGE_CASE_PATHS += [
    "../../03-02-2020.csv",
    "_hidden/.csv",
    "x.csv",
    "x.csv/03-03-2020.csv",
]
EDGE_CASE_PATHS += ["州" * 90 + "/03-02-2020.csv", "_" * 500 + "03-02-2020.csv"]

EDGE_CASE_COORDINATES = [
    (90.0, 180.0),
    (-90.0, -180.0),
    (-0.5, -0.0),
    (-0.5, 0.0),
    (0.0, 0.0),
    (91.0, 1.0),
]
EDGE_CASE_COORDINATES += [
    (float("nan"), 1.0),
    (None, 5.0),
    (5.0, None),
    (-1.0, -1.0),
    (1.0, float("inf")),
]

EDGE_CASE_NUMBERS = [
    None,
    "",
    "  ",
    " 12 ",
    "\t12",
    "+7",
    "-0",
    ".5",
    "12.",
    "1.2e1",
    "1e",
    "1e999",
    "NaN",
]
EDGE_CASE_NUMBERS += [
    "Infinity",
    "0x10",
    "12d",
    "1,204",
    "n/a",
    "٣",
    "3000000000",
    "007",
    "-",
    ".",
    "12.5N",
]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build edge-case rows for every table, keyed by table name."""
    return {
        "daily_reports": _make_edge_case_reports(),
        "report_revisions": [
            report("Fixed", "Aland", 2, 9, feed="rev", hour=5),
            report("Fixed", "Aland", 2, 9, feed="rev", hour=6),
            report("Older", "Aland", 3, 9, feed="rev", hour=-5),
            report("Tied", "Aland", 4, 9, feed="rev"),
            report("Only bad", None, 5, 9, feed="rev", hour=5),
            report("New date", "Aland", 45, 0, feed="rev"),
            report("Other", "Aland", 6, 1, feed="rev", hour=1),
            report("Gone 6", "Aland", 6, 3, feed="rev", hour=2),
        ],
        "report_lines": _make_edge_case_lines(),
        "country_aliases": [{"spelling": "", "canonical_name": "Blank"}],
        "state_aliases": [{"spelling": "QQ", "canonical_name": "Quiet, Quay"}],
        "stored_documents": [
            *[
                row
                for name in EDGE_CASE_NAMES
                for row in make_daily_series(name, name, [5, None, 0, 11])
            ],
            *make_daily_series(
                "Huge",
                "Aland",
                [1, INT_MAX // 2, INT_MAX, INT_MAX, 0, INT_MAX, INT_MAX, 7],
            ),
            *make_daily_series("Huge too", "Aland", [INT_MAX] * 30),
            *make_daily_series("Below zero", "Aland", [-5, -1, 100, 99, 50, 200]),
            *make_daily_series("Twin", "Aland", [1, 2, 4, 8, 16, 32], start=26),
        ],
        "dashboard_feed": _make_edge_case_feed(),
        "census_population": [
            make_census_row("Twin", "T2", 6400),
            make_census_row("Twin", "T10", 6400),
            make_census_row("Twin", "T0", None),
            make_census_row("Twin", "T3", 9**9, sumlev="010"),
            make_census_row("Huge", "H", 0),
            make_census_row("Huge too", "H2", None),
            make_census_row("Below zero", "B", 10**10),
            *[
                make_census_row(name, f"N{index}", 7)
                for index, name in enumerate(EDGE_CASE_NAMES)
            ],
        ],
    }


def _make_edge_case_reports() -> list[dict]:
    similar_names = [
        "Avon",
        "avon",
        " AVON ",
        "Avo",
        "Aven",
        "Avonn",
        "vAon",
        "Ävon",
        "ävon",
        "Av😀n",
    ]
    similar_names += ["A", "B"]
    return [
        *[report(name, name, 1) for name in EDGE_CASE_NAMES],
        *[
            report(name, "Aland", 2)
            for name in [*EDGE_CASE_NAMES, *EDGE_CASE_COMPOUND_NAMES, *similar_names]
        ],
        *[
            report("Timed", "Aland", 8, last_update=text)
            for text in EDGE_CASE_UPDATE_TIMES
        ],
        *[report("Filed", "Aland", 2, file_path=path) for path in EDGE_CASE_PATHS],
        *[
            report(f"Spot {point}", "Mapland", 3, latitude=point[0], longitude=point[1])
            for point in EDGE_CASE_COORDINATES
        ],
        *[
            report(None, country, 3, None)
            for country in (None, "UK", "uk", "United Kingdom", "")
        ],
        *[report("Huge", "Aland", 4, INT_MAX, deaths=-INT_MAX, recovered=-1)] * 3,
        report("Stateless", None, 4),
        *[
            report(f"Gone {day_no}", "Aland", day_no, 3, feed="rev")
            for day_no in range(2, 7)
        ],
        report("Superseded", "Aland", 7, 3, feed="rev", hour=-1),
        report("Standing", "Aland", 7, 3, feed="rev"),
    ]


def _make_edge_case_lines() -> list[dict]:
    def quote_field(text: str | None) -> str:
        return '"' + (text or "").replace('"', '""') + '"'

    def to_csv_line(*cells: str | None) -> str:
        return ",".join(map(quote_field, cells))

    single_line_names = [name for name in EDGE_CASE_NAMES if "\n" not in name]
    malformed_lines = ["Short", "", ",", SIX_COLUMN_HEADER, "A,B,,1,,,,,,9", "#a, b "]
    malformed_lines += ["\t", '"B\rC",X,,5,0,0', "Ends in a return,X\r", "\r"]
    malformed_header = '﻿"Deaths",,Confirmed,Deaths,"a,b",Country/Region'
    files = {
        "odd/03-01-2020.csv": [
            SIX_COLUMN_HEADER,
            *[to_csv_line(n, n, "", "1") for n in single_line_names],
        ],
        "odd/03-02-2020.csv": [
            EIGHT_COLUMN_HEADER,
            *[to_csv_line("N", "Aland", "", *[n] * 5) for n in EDGE_CASE_NUMBERS],
        ],
        "odd/03-03-2020.csv": ["", "  ", SIX_COLUMN_HEADER, *malformed_lines],
        "odd/03-04-2020.csv": [malformed_header, "1,2,3,4,5,UK"],
        "odd/03-05-2020.csv": [SIX_COLUMN_HEADER],
        "odd/03-06-2020.csv": [
            SIX_COLUMN_HEADER,
            *[to_csv_line(n, "Aland", "", "2") for n in EDGE_CASE_COMPOUND_NAMES],
        ],
        "odd/03-07-2020.csv": ["", " "],
        **{path: [SIX_COLUMN_HEADER, "Filed,Aland,,1,2,3"] for path in EDGE_CASE_PATHS},
    }
    rows = [
        row for path, lines in files.items() for row in make_archive_rows(path, lines)
    ]
    large_line_no_row = {
        "file_path": "odd/03-04-2020.csv",
        "line_no": 5_000_000_000,
        "line_text": "7,7,7,7,7,X",
    }
    return [*rows, large_line_no_row]


def _make_edge_case_feed() -> list[dict]:
    dates = [
        None,
        "",
        "2020-02-30",
        "2020-3-1",
        "2020-03-01 ",
        "2020-03-01T00:00",
        "2019-12-29",
    ]
    coordinates = [
        ("179.5", "10.5"),
        ("180", "11.5"),
        ("-179", "12.5"),
        ("7", "90"),
        ("0", "5"),
    ]
    return [
        *[make_feed_row(text) for text in dates],
        *[make_feed_row("2020-03-02", name, name) for name in EDGE_CASE_NAMES],
        *[
            make_feed_row("2020-03-03", "N", str(n), n, n, latitude=n, longitude=n)
            for n in EDGE_CASE_NUMBERS
        ],
        *[
            make_feed_row("2020-03-04", new="50", longitude=lon, latitude=lat)
            for lon, lat in coordinates
        ],
        *[
            make_feed_row("2020-05-01", total=total)
            for total in ("n/a", "-0.0000001", "1.25", "1.25")
        ],
        make_feed_row("2020-05-01", None, None, country_population_2018="0"),
        make_feed_row("2020-05-01", ' q"uoted,\n', country_population_2018="x"),
    ]


def make_census_row(
    name: str, code: str, population: int | None, sumlev: str = "040"
) -> dict:
    codes = {
        "sumlev": sumlev,
        "region_code": "X",
        "division_code": code[:2],
        "state_code": code,
    }
    return {**codes, "area_name": name, "popestimate2019": population}
