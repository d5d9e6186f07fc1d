import random

import pytest

from panelkit.llm.language import (
    identify_languages,
    keep_identified,
    train_dictionaries,
)
from panelkit.llm.queries import document_languages
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text

SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "brü stö ach ung keit",
    "cc": "по ст но ва ли",
}


def make_labelled_documents(spark, rows):
    return make_documents_df(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 400, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    return make_labelled_documents(
        spark,
        [*rows, (None, None, "dd"), (1, "", "dd"), (2, "no label", None), rows[0]],
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")["doc_id", "lang"].collect()
    )
    predictions = document_languages(spark, data_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in predictions)
        >= 0.98 * len(predictions)
        > 200
    )
    assert sum(row.rejected for row in predictions) <= 0.02 * len(predictions)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_dictionaries_are_bounded_and_independent_of_partitioning(training):
    dictionaries = train_dictionaries(training, dictionary_bytes=3000)
    assert dictionaries.keys() == SYLLABLES.keys()
    assert all(2700 < len(content) <= 3000 for content in dictionaries.values())
    assert (
        train_dictionaries(training.repartition(3), dictionary_bytes=3000)
        == dictionaries
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(training, max_languages=2)


def test_edge_case_rows(spark, training):
    rng = random.Random(1)
    dictionaries = train_dictionaries(training)
    mixed_language_text = generate_text(rng, 3000, SYLLABLES["aa"]) + generate_text(
        rng, 40_000, SYLLABLES["bb"]
    )
    uppercase_text = generate_text(rng, 12, SYLLABLES["cc"]).upper()
    identifiable_rows = [
        (1, mixed_language_text),
        (None, uppercase_text),
        (None, uppercase_text),
    ]
    docs_df = make_documents_df(
        spark,
        [*identifiable_rows, (2, None), (3, ""), (4, "12 + 3 = ½"), (5, "qzx wjy")],
    )
    result_df = identify_languages(docs_df, dictionaries)
    expected = [(1, "bb", False), (None, "cc", False), (None, "cc", False)]
    expected += [
        (2, "und", True),
        (3, "und", True),
        (4, "und", True),
        (5, [*dictionaries][0], True),
    ]
    assert_same_rows(result_df["doc_id", "lang_pred", "rejected"], expected)
    identified_df = keep_identified(docs_df, dictionaries)
    assert identified_df.columns == docs_df.columns
    assert_same_rows(identified_df["doc_id", "text"], identifiable_rows)


def test_tie_predicts_first_language_and_is_rejected(spark):
    text = generate_text(random.Random(2), 99)
    identical_dictionaries = {"z": text.encode(), "a": text.encode()}
    assert_same_rows(
        identify_languages(
            make_documents_df(spark, [(1, text)]), identical_dictionaries
        ),
        [(1, "z", 0.0, True)],
    )
    assert (
        keep_identified(
            make_documents_df(spark, [(1, text)]), {"z": text.encode()}
        ).count()
        == 1
    )


def test_empty_training_set(spark):
    assert train_dictionaries(make_labelled_documents(spark, [])) == {}
    assert identify_languages(make_labelled_documents(spark, []), {}).isEmpty()
    assert_same_rows(
        identify_languages(make_documents_df(spark, [(1, "a")]), {}),
        [(1, "und", 0.0, True)],
    )
