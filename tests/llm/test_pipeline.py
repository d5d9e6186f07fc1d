import random

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text

OTHER_LANGUAGE_SYLLABLES = "brü stö ach ung keit"


def write_corpus(spark, corpus_dir, texts, benchmark_texts):
    rows = [(doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in texts]
    docs_df = make_documents_df(
        spark, rows, ", lang string, source string, n_chars bigint"
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        list(enumerate(benchmark_texts)), "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 30)
    footer = generate_text(rng, 80)
    body = generate_text(rng, 90)
    texts = [(n, f"{generate_text(rng, 60)}\n{footer}", "aa") for n in range(10)]
    texts += [
        (n, generate_text(rng, 200, OTHER_LANGUAGE_SYLLABLES), "bb")
        for n in range(10, 20)
    ]
    texts += [
        (20, None, "aa"),
        (21, "", None),
        (22, "1234 !!!", "bb"),
        (23, footer, "aa"),
    ]
    # Documents 24 and 25 are near-duplicates only after the boilerplate footer is removed.
    texts += [
        (24, f"{body}\n{footer}", "aa"),
        (25, replace_random_words(rng, body, 1), None),
        texts[0],
    ]
    texts += [
        (26, f"{generate_text(rng, 50)} {benchmark_text}", "aa"),
        (None, generate_text(rng, 20_000), "aa"),
    ]
    corpus_dir = write_corpus(spark, tmp_path, texts, [benchmark_text])

    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    schema = docs_df.dtypes
    expected_ids = {*range(27), None}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22}, {23}, {25}, {26}]
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df, expected_ids = (
            spark.read.parquet(f"{corpus_dir}/{name}"),
            expected_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == schema
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        ), name
    rows = docs_df.collect()
    assert len(rows) == len(expected_ids)
    assert all(footer not in row.text and row.n_chars == len(row.text) for row in rows)

    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert {row.doc_id for row in packed_df.collect()} == expected_ids
    assert_same_rows(packed_df, corpus_pipeline.pack(spark, docs_df, corpus_dir))
    pieces_df = corpus_pipeline.run_to_tokens(spark, corpus_dir).selectExpr(
        "inline(pieces)"
    )
    assert_same_rows(pieces_df, packed_df["doc_id", "start", "n_tokens"])


@pytest.mark.parametrize("texts", [[], [(None, None, None)]])
def test_all_stages_handle_empty_or_null_corpus(spark, tmp_path, texts):
    corpus_dir = write_corpus(spark, tmp_path, texts, [])
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    counts = [
        stage(spark, docs_df, corpus_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, *[len(texts)] * 4]
