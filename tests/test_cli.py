"""End-to-end tests for the CLI commands, using three synthetic daily files."""

import csv
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from panelkit.cli import main
from panelkit.jobs.snapshot import run_snapshot
from panelkit.operators.documents import camel_case
from panelkit.sinks.documents import DocumentTable
from tests.comparing import assert_same_rows
from tests.warehouses import (
    EIGHT_COLUMN_HEADER,
    SIX_COLUMN_HEADER,
    make_archive_rows,
    create_arrow_table,
    day,
    report,
    make_daily_series,
    write_files,
    write_warehouse,
)

DAILY_FILES = {
    "01-22-2020.csv": [
        SIX_COLUMN_HEADER,
        "Hubei,Mainland China,1/22/2020 17:00,100,5,",
        '"King County, WA",US,1/22/20 7:5,2,,',
        '"Snohomish County, WA",US,1/22/20 17:00,1,0,0',
        ",UK,,1,,",
    ],
    "01-23-2020.csv": [
        SIX_COLUMN_HEADER,
        "Hubei,Mainland China,1/23/20 17:00,150,7,10",
        ",UK,1/23/20 17:00,2,0,0",
        ",Republic of Korea,1/23/20 17:00,4,0,0",
    ],
    "01-25-2020.csv": [
        EIGHT_COLUMN_HEADER,
        "Hubei,China,2020-01-25T10:00:00,140,9,30,30.97,112.27",
        "Washington,US,2020-01-25T10:00:00,8,1,1,47.4,-121.49",
        ",United Kingdom,2020-01-25T10:00:00,3,0,1,,",
        ',"Korea, South",2020-01-24T23:00:00,6,1,0,36.0,128.0',
    ],
    "README.md": ["Not a report", "at all"],
}

FIELDS = [
    "state",
    "country",
    "recordDate",
    "totalConfirmed",
    "totalDeaths",
    "totalRecovered",
]
FIELDS += ["newConfirmed", "newDeaths", "newRecovered"]
EXPECTED = [line.split(",") for line in """\
Hubei,China,2020-01-22,100,5,0,100,5,0
Hubei,China,2020-01-23,150,7,10,50,2,10
Hubei,China,2020-01-25,140,9,30,-10,2,20
South Korea,South Korea,2020-01-22,0,0,0,0,0,0
South Korea,South Korea,2020-01-23,4,0,0,4,0,0
South Korea,South Korea,2020-01-25,6,1,0,2,1,0
UK,United Kingdom,2020-01-22,1,0,0,1,0,0
UK,United Kingdom,2020-01-23,2,0,0,1,0,0
UK,United Kingdom,2020-01-25,0,0,0,-2,0,0
United Kingdom,United Kingdom,2020-01-22,0,0,0,0,0,0
United Kingdom,United Kingdom,2020-01-23,0,0,0,0,0,0
United Kingdom,United Kingdom,2020-01-25,3,0,1,3,0,1
Washington,United States,2020-01-22,3,0,0,3,0,0
Washington,United States,2020-01-23,0,0,0,-3,0,0
Washington,United States,2020-01-25,8,1,1,8,1,1""".splitlines()]

CENSUS = [
    "SUMLEV,REGION,DIVISION,STATE,NAME,POPESTIMATE2019,POPEST18PLUS2019,PCNT_POPEST18PLUS",
    "010,0,0,00,United States,900000,700000,77.8",
    "040,X,X,05,Washington,64000,48000,75.0",
]


@pytest.fixture
def source(spark, tmp_path) -> str:
    return write_files(tmp_path / "daily reports", DAILY_FILES)


@pytest.fixture
def target(tmp_path) -> Path:
    return tmp_path / "out"


def run(command: str, source: str, target: Path, *extra_args: str) -> None:
    main([command, "--input", source, "--target", str(target), *extra_args])


def read_csv_records(csv_dir: Path) -> list[dict]:
    lines_per_file = [file.read_text().splitlines() for file in csv_dir.glob("*.csv")]
    return [row for lines in lines_per_file for row in csv.DictReader(lines)]


def assert_matches_expected_panel(records) -> None:
    assert_same_rows(
        [[str(record[name]) for name in FIELDS] for record in records], EXPECTED
    )


def test_csv_sink_overwrites_output_and_defaults_to_one_file(source, target):
    run("snapshot", source, target, "--sink", "csv", "--files", "3")
    assert len(list(target.glob("*.csv"))) == 3
    run("snapshot", source, target, "--sink", "csv")
    assert len(list(target.glob("*.csv"))) == 1

    assert list(read_csv_records(target)[0]) == [*FIELDS[:6], "id", *FIELDS[6:]]
    assert_matches_expected_panel(read_csv_records(target))


@pytest.mark.parametrize(
    ("files", "written"), [("1", 1), ("2", 2), ("17", 17), ("per-task", 4)]
)
def test_file_row_limit_applies_only_in_per_task_mode(
    source, target, monkeypatch, files, written
):
    monkeypatch.setattr("panelkit.sinks.csv_files.ROWS_PER_TASK_FILE", 4)
    run("snapshot", source, target, "--sink", "csv", "--files", files)
    assert len(list(target.glob("*.csv"))) == written
    assert_matches_expected_panel(read_csv_records(target))


def test_merge_is_incremental_and_idempotent(spark, tmp_path, target, capsys):
    tables = {"daily_reports": [report("Avon", "Aland", 1, 10)]}
    run("merge", write_warehouse(tmp_path, tables), target)
    tables["report_revisions"] = [report("Avon", "Aland", 1, 15, hour=1)]
    for _ in range(2):
        run("merge", write_warehouse(tmp_path, tables), target)
    assert capsys.readouterr().out.splitlines()[1:] == [
        "merged the new deliveries",
        "no delivery is new",
    ]

    run("table", f"{target}/totals", tmp_path / "copy", "--compact")
    assert pq.read_table(tmp_path / "copy")["confirmed"].to_pylist() == [15]
    main(["table", "--input", f"{target}/totals", "--unused"])
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_stack_and_archive_preserve_unknown_columns(spark, tmp_path, target):
    files = {"1.csv": ["FIPS,Active", "05,1"], "2.csv": ["Tested", "2"]}
    run("stack", write_files(tmp_path / "files", files), target)
    assert pq.read_table(target).column_names == [
        "FIPS",
        "Active",
        "Tested",
        "file_path",
    ]

    archive_rows = [
        row for name, lines in files.items() for row in make_archive_rows(name, lines)
    ]
    run("archive", write_warehouse(tmp_path, {"report_lines": archive_rows}), target)
    expected = [("05", "1", None, "1.csv", 2), (None, None, "2", "2.csv", 2)]
    assert_same_rows(pq.read_table(target), expected)


def test_publishing_is_idempotent(spark, source, target):
    for _ in range(2):
        run("snapshot", source, target, "--sink", "es", "--option", "compression=gzip")
        assert_matches_expected_panel(
            DocumentTable(spark, str(target)).read().collect()
        )
    assert list(target.rglob("*.gz.parquet"))
    with pytest.raises(SystemExit, match="ids of 64 bits, not 32"):
        run("snapshot", source, target, "--sink", "es", "--id-bits", "32")


def test_index_target_uses_elasticsearch_connector(source, monkeypatch):
    calls = {}

    def make_recorder(method_name):
        def record_call(writer, *args, **options):
            calls[method_name] = args or options
            return writer

        return record_call

    for method_name in ("format", "options", "mode", "save"):
        monkeypatch.setattr(DataFrameWriter, method_name, make_recorder(method_name))
    run(
        "snapshot",
        source,
        "index:deltas",
        "--sink",
        "es",
        "--option",
        "es.nodes=search.example",
    )

    assert calls["format"] == ("org.elasticsearch.spark.sql",)
    assert {"es.mapping.id": "id", "es.nodes": "search.example"}.items() <= calls[
        "options"
    ].items()
    assert (calls["mode"], calls["save"]) == (("append",), ("deltas",))


def test_bulk_sink_supports_32_bit_ids(source, target):
    run(
        "snapshot",
        source,
        target,
        "--sink",
        "bulk",
        "--index",
        "cases",
        "--id-bits",
        "32",
    )
    text = "".join(file.read_text() for file in target.glob("part-*"))
    lines = [json.loads(line) for line in text.splitlines()]
    actions, documents = lines[::2], lines[1::2]
    assert actions == [
        {"index": {"_index": "cases", "_id": str(doc["id"])}} for doc in documents
    ]
    assert all(abs(document["id"]) <= 2**31 for document in documents)
    assert_matches_expected_panel(documents)


def test_invalid_row_fails_job_unless_quarantine_is_configured(
    source, target, tmp_path
):
    run("snapshot", source, target, "--sink", "csv")
    files_before = sorted(target.iterdir())
    write_files(
        Path(source),
        {"late/01-26-2020.csv": [SIX_COLUMN_HEADER, *["Hubei,,,1,1,1"] * 2]},
    )

    with pytest.raises(SystemExit, match="late/01-26-2020.csv: state_without_country"):
        run("snapshot", source, target, "--sink", "csv")
    assert sorted(target.iterdir()) == files_before

    run(
        "snapshot",
        source,
        target,
        "--sink",
        "csv",
        "--quarantine",
        str(tmp_path / "bad"),
    )
    assert_matches_expected_panel(read_csv_records(target))
    assert_same_rows(
        pq.read_table(
            tmp_path / "bad", columns=["file_path", "province_state", "reason"]
        ),
        [("late/01-26-2020.csv", "Hubei", "state_without_country")] * 2,
    )


@pytest.mark.parametrize("sink", [[], ["--sink", "fax"]])
def test_rejects_missing_or_unknown_sink(spark, source, target, sink):
    with pytest.raises(SystemExit):
        run("snapshot", source, target, *sink)
    with pytest.raises(ValueError, match="sink must be one of"):
        run_snapshot(spark, source, "".join(sink[1:]), str(target))
    assert not target.exists()


def test_input_without_valid_reports_does_not_overwrite_export(
    source, target, tmp_path
):
    run("snapshot", source, target, "--sink", "csv")
    no_reports_dir = write_files(
        tmp_path / "wrong folder", {"notes.txt": ["no reports"]}
    )
    bad_filename_dir = write_files(
        tmp_path / "misnamed", {"2020-03-01.csv": [SIX_COLUMN_HEADER, "Avon,Aland"]}
    )
    for input_dir in (no_reports_dir, bad_filename_dir):
        with pytest.raises(SystemExit, match="no sound report rows"):
            run(
                "snapshot",
                input_dir,
                target,
                "--sink",
                "csv",
                "--quarantine",
                str(tmp_path / "bad"),
            )
    assert_matches_expected_panel(read_csv_records(target))


def test_rejects_overlapping_directories(source, target):
    with pytest.raises(SystemExit, match="must lie outside"):
        run(
            "snapshot",
            source,
            target,
            "--sink",
            "csv",
            "--quarantine",
            f"file:{target}/",
        )
    with pytest.raises(SystemExit, match="must lie outside"):
        run("snapshot", source, Path(source) / "export", "--sink", "csv")
    with pytest.raises(SystemExit, match="must lie outside"):
        run("watch", f"{source}/*", Path(source) / "watched")
    run("snapshot", source, target, "--sink", "csv")
    with pytest.raises(SystemExit, match="must lie outside"):
        run("reload", str(target), target)


def read_committed_rows(table_dir: Path, *extra_args: str) -> pa.Table:
    """Export a job's table with the ``table`` command and return its rows."""
    export_dir = table_dir.with_name(f"{table_dir.name}-copy")
    run("table", str(table_dir), export_dir, *extra_args)
    return pq.read_table(export_dir)


@pytest.mark.parametrize(
    ("command", "table"), [("backfill", "panel"), ("watch", "table")]
)
def test_backfill_and_watch_produce_same_panel(source, target, command, table):
    run(command, source, target)
    rows = read_committed_rows(target / table)
    assert_matches_expected_panel(
        rows.rename_columns(list(map(camel_case, rows.column_names))).to_pylist()
    )


def test_watch_generates_alerts_from_document_directory(spark, target, tmp_path):
    (tmp_path / "inbox").mkdir()
    documents = create_arrow_table(
        "stored_documents", make_daily_series("Avon", "Aland", [99, 100])
    )
    pq.write_table(documents, tmp_path / "inbox/first.parquet")
    run("watch", str(tmp_path / "inbox"), target, "--table", "alerts")
    assert_same_rows(
        read_committed_rows(target / "table"), [("Avon", "Aland", 100, day(2), 100)]
    )

    with pytest.raises(SystemExit, match="lack report_date"):
        run("watch", str(tmp_path / "inbox"), tmp_path / "weeks", "--table", "weeks")


def test_republish_increments_run_number(spark, target, tmp_path_factory):
    tables = {"daily_reports": [report("Avno", "Aland", 1, 1)]}
    run("republish", write_warehouse(tmp_path_factory.mktemp("monday"), tables), target)
    tables["report_revisions"] = [report("Avon", "Aland", 1, 2, hour=1)]
    run(
        "republish", write_warehouse(tmp_path_factory.mktemp("tuesday"), tables), target
    )

    store = read_committed_rows(target / "store", "--compact")
    assert_same_rows(store.select(["state", "run_no"]), [("Avno", 1), ("Avon", 2)])


def test_listing_prints_generated_feed(source, target, tmp_path, capsys):
    census_dir = write_files(tmp_path / "census", {"states.csv": CENSUS})
    run("feed", source, target, "--census", f"{census_dir}/states.csv")
    assert next(iter(read_csv_records(target)[0])) == "date"

    main(["listing", "--input", str(target)])
    output_lines = [
        line.replace(" ", "") for line in capsys.readouterr().out.splitlines()
    ]
    assert (
        "|4|2020-01-25|UnitedStates|Washington|8.0|8.0|1.0|1.0|64000.0|0.01250%|"
        in output_lines
    )


def test_population_table_preserves_codes_as_strings(spark, target, tmp_path):
    census_dir = write_files(tmp_path / "census", {"states.csv": CENSUS})
    for _ in range(2):
        run("population", census_dir, target)
    assert_same_rows(
        pq.read_table(target), [("Washington", "05", "X", "X", 64000, 48000, 75.0, 1)]
    )


def test_export_can_be_reloaded(source, target, tmp_path):
    run("snapshot", source, target, "--sink", "csv", "--files", "2")
    write_files(target, {"notes.txt": ["left here", "by someone"]})
    run("reload", str(target), tmp_path / "table")
    assert pq.read_table(tmp_path / "table").column_names == FIELDS
    assert_matches_expected_panel(pq.read_table(tmp_path / "table").to_pylist())


def test_explore_normalizes_every_row(source, target):
    run("explore", source, target)
    table = pq.read_table(target, filters=[("UpdatedDate", "=", "01-22-2020")])
    assert_same_rows(
        table.select(["State", "Country", "Deaths"]),
        [
            ("Hubei", "China", 5.0),
            (" WA", "United States", None),
            (" WA", "United States", 0.0),
            ("United Kingdom", "United Kingdom", None),
        ],
    )


def test_named_queries_can_be_listed_and_run(awkward_dir, target, capsys):
    main(["list"])
    assert "daily_deltas" in capsys.readouterr().out
    run("query", awkward_dir, target, "preview_rows")
    assert len(pq.read_table(target)) == 5
