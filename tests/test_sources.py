"""Tests for daily file readers and line archive restores. The malformed files are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelkit.sources.csv_tables import read_feed
from panelkit.sources.line_archive import archived_path, restore_files
from panelkit.sources.report_files import (
    read_by_header,
    read_report_files,
    stream_report_files,
)
from tests.comparing import assert_same_rows
from tests.warehouses import (
    EIGHT_COLUMN_HEADER,
    SIX_COLUMN_HEADER,
    make_archive_rows,
    day,
    create_table_df,
    write_files,
)


def test_fields_map_by_position_and_invalid_numbers_become_null(spark, tmp_path):
    files = {
        "a+b/03-01-2020.csv": [
            "",
            "\ufeffDeaths,Confirmed",
            " x ,y,,12.0,2",
            "   ",
            "short",
        ],
        "about.csv": [
            f"{EIGHT_COLUMN_HEADER},Notes\r",
            '"a ""b"", c","",,3000000000,+1,1,12.5N,-7.25,n\r',
        ],
        "03-02-2020.csv": [SIX_COLUMN_HEADER],
        "03-03-2020.txt": [SIX_COLUMN_HEADER, "ignored"],
    }
    assert_same_rows(
        read_report_files(spark, write_files(tmp_path, files)),
        [
            ("a+b/03-01-2020.csv", day(1), " x ", "y", None, None, 2, None, None, None),
            ("a+b/03-01-2020.csv", day(1), "short", *[None] * 7),
            ("about.csv", None, 'a "b", c', None, None, None, 1, 1, None, -7.25),
        ],
    )


@pytest.mark.parametrize("reader", ["position", "header", "stream"])
@pytest.mark.parametrize("origin", ["LF files", "CRLF files", "archive"])
def test_readers_return_one_row_per_data_line(spark, tmp_path, origin, reader):
    lines = [
        "  ",
        SIX_COLUMN_HEADER,
        "\t",
        '"B\rC",X,,5,0,0',
        "",
        SIX_COLUMN_HEADER,
        "a,b",
    ]
    if origin == "archive":
        path = f"{'州' * 100}/03-01-2020.csv"
        input_dir = restore_files(
            create_table_df(spark, "report_lines", make_archive_rows(path, lines)),
            f"{tmp_path}/in",
        )
    else:
        path, line_suffix = "a/03-01-2020.csv", "\r" * (origin == "CRLF files")
        input_dir = write_files(
            tmp_path / "in", {path: [line + line_suffix for line in lines]}
        )

    if reader == "header":
        df = read_by_header(spark, input_dir)[
            "file_path", "Province/State", "Country/Region"
        ]
    elif reader == "position":
        df = read_report_files(spark, input_dir)[
            "file_path", "province_state", "country_region"
        ]
    else:
        df = stream_report_files(spark, input_dir)[
            "file_path", "province_state", "country_region"
        ]
        writer = df.writeStream.trigger(availableNow=True)
        writer.start(
            f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
        ).awaitTermination()
        df = spark.read.parquet(f"{tmp_path}/out")
    expected = [
        ("\t", None),
        ("B\rC", "X"),
        ("Province/State", "Country/Region"),
        ("a", "b"),
    ]
    df = df.withColumn("file_path", archived_path(F.col("file_path")))
    assert_same_rows(df, [(path, *fields) for fields in expected])


def test_header_detection_is_unaffected_by_filters_and_batch_boundaries(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    files = {f"{n}.csv": [*[""] * (n % 4), "header", "a", "b"] for n in range(30)}
    df = read_report_files(spark, write_files(tmp_path, files))
    assert (df.count(), df.filter("province_state = 'b'").count()) == (60, 30)


def test_header_beyond_first_input_split_raises(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    input_dir = write_files(
        tmp_path, {"late.csv": [*[""] * 600, SIX_COLUMN_HEADER, "a,b"]}
    )
    for reader in (read_report_files, read_by_header):
        with pytest.raises(PythonException, match="header cannot be found"):
            reader(spark, input_dir).collect()


@pytest.mark.parametrize(
    ("state", "split"), [('a ""b"", c', True), ("two\nlines", False)]
)
def test_feed_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, configure, state, split
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    header = ",".join(
        ["date", *create_table_df(spark, "dashboard_feed", []).columns[1:]]
    )
    lines = [header, *[f'2020-03-01,Aland,"{state}"'] * 400]
    feed_df = read_feed(spark, write_files(tmp_path, {"data.csv": lines}) + "/data.csv")
    assert (feed_df.select(F.spark_partition_id()).distinct().count() > 5) == split
    assert_same_rows(
        feed_df.select("province_or_state"), [(state.replace('""', '"'),)] * 400
    )


def test_read_report_files_accepts_glob_pattern(spark, tmp_path):
    write_files(
        tmp_path,
        dict.fromkeys(["03-01-2020.csv", "04-01-2020.csv"], [SIX_COLUMN_HEADER, "a,b"]),
    )
    df = read_report_files(spark, f"{tmp_path}/03-*.csv").select(
        "file_path", "record_date"
    )
    assert_same_rows(df, [("03-01-2020.csv", day(1))])


def test_read_by_header_unions_columns_by_name_in_first_seen_order(spark, tmp_path):
    files = {
        "1.csv": ["﻿b,a", "1,2", "1,2"],
        "2.csv": [" ", 'a,"c,d",a,b', "3,4,5"],
        "3.csv": ["e"],
    }
    union_df = read_by_header(spark, write_files(tmp_path, files))
    assert union_df.columns == ["b", "a", "c,d", "e", "file_path"]
    duplicate_row = ("1", "2", None, None, "1.csv")
    assert_same_rows(
        union_df, [duplicate_row, duplicate_row, (None, "3", "4", None, "2.csv")]
    )


def test_header_is_skipped_once_when_file_spans_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    lines = ["Deaths,Confirmed", *[f"{n},{-n}" for n in range(400)]]
    input_dir = write_files(tmp_path, {"03-01-2020.csv": lines})

    by_position_df = read_report_files(spark, input_dir)
    assert by_position_df.select(F.spark_partition_id()).distinct().count() > 3
    assert_same_rows(
        by_position_df.select("province_state"), [(str(n),) for n in range(400)]
    )
    by_name_df = read_by_header(spark, input_dir, ["Confirmed"]).drop("file_path")
    assert_same_rows(by_name_df, [(str(-n),) for n in range(400)])


def test_restore_files_preserves_line_order(spark, tmp_path):
    lines = [SIX_COLUMN_HEADER, *[f"Zürich {n},Aland" for n in range(50)]]
    restore_files(
        create_table_df(
            spark, "report_lines", make_archive_rows("a/x (1).csv", lines)[::-1]
        ),
        str(tmp_path),
    )
    assert (tmp_path / "piece-0/a/x (1).csv").read_text("utf-8").splitlines() == lines


def test_large_file_is_restored_in_chunks_and_read_as_one_file(spark, tmp_path):
    lines = [*[""] * 12, SIX_COLUMN_HEADER, *[f"Avon,Aland,,{n}" for n in range(35)]]
    archive_df = create_table_df(
        spark, "report_lines", make_archive_rows("a/03-01-2020.csv", lines)
    )
    restored_path = restore_files(
        archive_df, str(tmp_path / "two words"), lines_per_piece=10
    )

    assert len(list(tmp_path.rglob("03-01-2020.csv"))) == 4
    df = read_report_files(spark, restored_path).select("file_path", "confirmed")
    assert_same_rows(df, [("a/03-01-2020.csv", n) for n in range(35)])


def test_restore_files_prevents_path_traversal(spark, tmp_path):
    paths = ["../../up.csv", f"{tmp_path}/absolute.csv", "a/./../b.csv", "_x/!.csv"]
    archive_rows = [
        row for path in paths for row in make_archive_rows(path, ["header", "row"])
    ]
    restored_path = restore_files(
        create_table_df(spark, "report_lines", archive_rows), str(tmp_path / "a/inside")
    )

    target_dir = Path(tmp_path / "a/inside/piece-0")
    assert [file.is_relative_to(target_dir) for file in tmp_path.rglob("*.csv")] == [
        True
    ] * 4
    paths_df = read_report_files(spark, restored_path).select(
        archived_path(F.col("file_path"))
    )
    assert_same_rows(paths_df, [(path,) for path in paths])
