import math
import random
from collections import Counter

import pytest

from panelkit.llm.fingerprints import (
    fingerprint_columns,
    fingerprint_documents,
    estimate_similarity,
)
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    reference_tokenize,
    generate_text,
)


def generalised_jaccard(*texts):
    term_counts = (Counter(reference_tokenize(text)) for text in texts)
    left, right = (
        Counter({term: 1 + math.log(n) for term, n in counts.items()})
        for counts in term_counts
    )
    return (left & right).total() / (left | right).total()


def test_sample_collision_rate_approximates_generalised_jaccard(spark):
    rng = random.Random(0)
    text = generate_text(rng, 300, "a b c d")
    pairs = [
        (text, replace_random_words(rng, text, num_edits))
        for num_edits in (0, 10, 80, 200, 300)
    ]
    pairs += [
        ("a", "a " * 7),
        ("a " * 50 + "b", "a " + "b " * 50),
        ("a a b", "a a a b c"),
    ]
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], ["n", "left", "right"]
    )
    fingerprints_df = fingerprint_columns(
        pairs_df, {"left": "a", "right": "b"}, samples=6000
    )
    collision_rates = [
        row[1]
        for row in sorted(
            fingerprints_df.select("n", estimate_similarity("a", "b")).collect()
        )
    ]
    assert collision_rates == pytest.approx(
        [generalised_jaccard(*pair) for pair in pairs], abs=0.025
    )


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = "filler " * 300_000
    rows = [
        (1, "Some words"),
        (2, "words\tsome"),
        (None, "Some words"),
        (1, "Some words"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, long_text),
        (7, long_text + "one two three four five"),
    ]
    docs_df = make_documents_df(spark, rows)
    result_rows = fingerprint_documents(docs_df).collect()
    fingerprints = dict(result_rows)
    assert len(result_rows) == len(rows) and fingerprints == dict(
        fingerprint_documents(docs_df.coalesce(1)).collect()
    )
    assert (
        fingerprints[1]
        == fingerprints[2]
        == fingerprints[None]
        != fingerprints[6]
        != fingerprints[7]
    )
    assert fingerprints[3] == fingerprints[4] == fingerprints[5] == "0" * 256


def test_empty_input(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()
