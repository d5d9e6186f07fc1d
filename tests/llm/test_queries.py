"""Tests for the columns that whole-table queries derive from operator output, using synthetic rows."""

import math
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelkit.llm import queries
from panelkit.llm.__main__ import main
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from tests.llm.corpora import make_documents_df


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, rows, extra_schema=""):
        make_documents_df(spark, rows, extra_schema).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        return query(spark, str(tmp_path))

    return run_query


def first_id_in_fold(fold, num_folds):
    return next(n for n in range(99) if crc32(str(n).encode()) % num_folds == fold)


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_language_id_training_excludes_held_out_documents(run):
    train_id = first_id_in_fold(1, 4)
    held_out_id = first_id_in_fold(2, 4)
    rows = [(train_id, "kalo mine suta", "aa"), (held_out_id, "brüst achung", "bb")]
    result_df = run(queries.document_languages, rows, ", lang string")[
        "doc_id", "held_out", "lang_pred"
    ]
    assert_same_rows(result_df, [(train_id, False, "aa"), (held_out_id, True, "aa")])


def test_held_out_documents_are_scored_but_excluded_from_training(run):
    train_id = first_id_in_fold(1, 10)
    held_out_id = first_id_in_fold(0, 10)
    result_df = run(
        queries.language_model_scores, [(train_id, "A a b"), (held_out_id, "a c")]
    )
    assert_same_rows(
        result_df.drop("score", "perplexity"),
        [
            (train_id, False, 4, 4, 4, math.log10(2.1 * 2.1 * 1.1 * 1.1 / 4.4**4)),
            (held_out_id, True, 3, 2, 4, math.log10(2.1 * 0.1 * 1.1 / 4.4**3)),
        ],
    )


def test_pii_spans_are_sorted_by_kind_then_start(run):
    spans = "email:14:27,email:32:45,ip:2:11"
    assert_same_rows(
        run(
            queries.personal_data,
            [(1, "é 192.0.2.1 ; a@example.org and b@example.org"), (2, None)],
        ),
        [
            (1, 2, 1, 0, 0, sha256_hex(spans), spans),
            (2, 0, 0, 0, 0, sha256_hex(""), ""),
        ],
    )


def test_repeated_substrings_counts_removed_bytes_and_hashes_remainder(run):
    assert_same_rows(
        run(
            queries.repeated_substrings,
            [(1, "é" * 25), (2, f"<{'é' * 30}|{'é' * 25}>"), (3, None)],
        ),
        [
            (1, 50, 0, 0, sha256_hex("é" * 25)),
            (2, 113, 110, 2, sha256_hex("<|>")),
            (3, 0, 0, 0, sha256_hex("")),
        ],
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.texts_without_boilerplate, queries.TEXTS_WITHOUT_BOILERPLATE_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["boilerplate", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, data_root, tmp_path, query, statement):
    sample = pq.read_table(data_root / "sf0.01/documents.parquet")
    texts = [
        None,
        "",
        " \n",
        "Menu",
        "MENU",
        *(f"page {n}\n\n Menu\r" for n in range(5)),
    ]
    edge_case_rows = [{"doc_id": -1 - n, "text": text} for n, text in enumerate(texts)]
    docs = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    assert_same_table(
        query(spark, str(tmp_path)).toArrow(), run_sql(statement, str(tmp_path))
    )


def test_query_runs_from_cli(spark, data_root, tmp_path):
    input_dir = data_root / "sf0.001"
    target = str(tmp_path / "out")
    main(["document_fingerprints", "--input", str(input_dir), "--target", target])
    id_dfs = (
        spark.read.parquet(path)[["doc_id"]]
        for path in (target, f"{input_dir}/documents.parquet")
    )
    assert_same_rows(*id_dfs)


def test_detects_all_verbatim_benchmark_leaks_in_sample(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    benchmark_items = spark.read.parquet(f"{input_dir}/benchmark.parquet").collect()
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").collect()
    expected_ids = {
        doc.doc_id
        for doc in docs
        if any(item.text in doc.text for item in benchmark_items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, input_dir).collect()
        if row.contaminated
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )
