"""Tests that sinks round-trip data unchanged and reject writes that would lose data."""

import json
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelkit.jobs.population import publish_dimension
from panelkit.operators.cleanse import rejected
from panelkit.operators.documents import DuplicateIdError, to_documents, to_export
from panelkit.sinks.bulk import read_bulk_files, write_bulk_files
from panelkit.sinks.csv_files import write_csv
from panelkit.sinks.documents import DocumentTable
from panelkit.sinks.quarantine import write_quarantine
from panelkit.sources.csv_tables import read_export, reload_export
from panelkit.sources.dialect import LINE_BREAK_MARKERS
from panelkit.storage.tables import open_table
from tests.comparing import assert_same_rows
from tests.warehouses import (
    EDGE_CASE_NAMES,
    create_table_df,
    report,
    make_daily_series,
    write_files,
)


@pytest.fixture(scope="module")
def panel_of(spark):
    def build_panel(names, totals=(5, 3)):
        rows = [
            row for name in names for row in make_daily_series(name, name[::-1], totals)
        ]
        return create_table_df(spark, "stored_documents", rows)

    return build_panel


@pytest.mark.parametrize("line_breaks", ["\r\n", ""])
def test_csv_export_round_trips_special_characters(
    spark, panel_of, tmp_path, line_breaks
):
    special_chars = " ,\"\\\t\0#'😀\ufeff\u2028a" + line_breaks
    names = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    output_dir = str(tmp_path)
    export_df = to_export(panel_of(names))
    write_csv(export_df, output_dir, files=3)
    assert_same_rows(read_export(spark, output_dir), export_df)
    assert_same_rows(reload_export(spark, output_dir), export_df.drop("id"))

    (tmp_path / LINE_BREAK_MARKERS[bool(line_breaks)]).unlink()
    assert_same_rows(read_export(spark, output_dir), export_df)


def test_reload_export_keeps_numeric_names_as_strings(spark, panel_of, tmp_path):
    write_csv(to_export(panel_of(["007"], [1])), str(tmp_path))
    reloaded_df = reload_export(spark, str(tmp_path))
    assert_same_rows(reloaded_df.select("state", "country"), [("007", "700")])


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(
    panel_of, tmp_path
):
    output_dir = write_files(tmp_path, {"thesis.csv": ["years of work"]})
    with pytest.raises(FileExistsError, match="thesis.csv"):
        write_csv(panel_of(["Avon"]), output_dir)
    assert (tmp_path / "thesis.csv").exists()


@pytest.mark.parametrize("id_bits", [64, 128])
def test_bulk_files_respect_size_limit_and_keep_action_document_pairs(
    spark, panel_of, tmp_path, id_bits
):
    documents_df = to_documents(panel_of(EDGE_CASE_NAMES), id_bits)
    write_bulk_files(
        documents_df.coalesce(2), str(tmp_path), "cases", documents_per_file=5
    )

    for part_file in tmp_path.glob("part-*"):
        *lines, trailing_text = part_file.read_text("utf-8").split("\n")
        assert trailing_text == "" and len(lines) <= 10
        assert ["index" in json.loads(line) for line in lines] == [True, False] * (
            len(lines) // 2
        )
    parsed_df = read_bulk_files(spark, str(tmp_path), id_bits)
    assert_same_rows(parsed_df, documents_df.select(F.lit("cases"), "*"))


@pytest.mark.parametrize("after_action", [['{"id":2}'], []])
def test_bulk_action_without_matching_document_raises(spark, tmp_path, after_action):
    # Intentionally malformed bulk file.
    lines = ['{"index":{"_index":"i","_id":"1"}}', *after_action]
    input_dir = write_files(tmp_path, {"part-0": lines})
    with pytest.raises(PySparkException, match="action 1 is followed by"):
        read_bulk_files(spark, input_dir).collect()


@pytest.mark.parametrize("id_bits", [64, 128])
def test_publish_upserts_by_id_without_deleting(spark, panel_of, tmp_path, id_bits):
    store = DocumentTable(spark, str(tmp_path), id_bits=id_bits)
    store.publish(to_documents(panel_of(["a", "b"], [1]), id_bits))
    store.publish(to_documents(panel_of(["b", "c"], [2]), id_bits))
    assert_same_rows(
        store.read().select("state", "totalConfirmed"), [("a", 1), ("b", 2), ("c", 2)]
    )

    store.publish(to_documents(panel_of(["a", "b"], [1]), id_bits))
    assert_same_rows(
        store.read().select("state", "totalConfirmed"), [("a", 1), ("b", 1), ("c", 2)]
    )
    assert (
        open_table(spark, str(tmp_path)).written_rows().filter("state = 'a'").count()
        == 1
    )


def test_duplicate_ids_are_rejected_before_writing(spark, panel_of, tmp_path):
    store = DocumentTable(spark, str(tmp_path / "store"))
    store.publish(to_documents(panel_of(["a"], [1])).withColumn("id", F.lit(7)))

    duplicates_df = to_documents(panel_of(["b", "b"], [1]))
    id_collision_df = to_documents(panel_of(["c"], [1])).withColumn("id", F.lit(7))
    for documents_df in (duplicates_df, id_collision_df):
        with pytest.raises(DuplicateIdError):
            store.publish(documents_df)
    assert_same_rows(store.read().select("state"), [("a",)])

    with pytest.raises(DuplicateIdError):
        write_bulk_files(duplicates_df, str(tmp_path / "bulk"))
    assert not (tmp_path / "bulk").exists()


def test_write_quarantine_returns_row_counts_by_reason(spark, tmp_path):
    rows = [report("Avon", None, 1), report("Avon", None, 1), report("A,B", "Aland", 1)]
    counts = write_quarantine(
        rejected(create_table_df(spark, "daily_reports", rows)), str(tmp_path)
    )
    assert counts == {"state_without_country": 2, "bad_compound_place": 1}


def test_publish_dimension_rejects_duplicate_keys(spark, tmp_path):
    duplicates_df = spark.createDataFrame([("Avon",), ("Avon",)], "area_name string")
    with pytest.raises(ValueError, match="'Avon' occurs 2 times"):
        publish_dimension(duplicates_df, "area_name", str(tmp_path / "dimension"))
    assert not (tmp_path / "dimension").exists()
