"""All addresses and numbers in these tests are synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm.lstm_crf import BiLstmCrf, viterbi_decode
from panelkit.llm.pii import find_pii, build_training_snippets, train_tagger
from panelkit.llm.pii_patterns import find_pattern_spans
from tests.llm.corpora import make_documents_df

TEST_CARD_NUMBER = "4111 1111 1111 1111"


def reference_pii_spans(text):
    def extract_digits(candidate):
        return [int(char) for char in re.findall("[0-9]", candidate)]

    def is_valid_card(candidate):
        doubled = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        )
        checksum = sum(value - 9 * (value > 9) for value in doubled)
        return 13 <= len(extract_digits(candidate)) <= 19 and checksum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        ("card", "[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))


@pytest.fixture(scope="module")
def network(sample):
    return train_tagger(build_training_snippets(sample.filter("doc_id % 4 > 0")))


@pytest.fixture(scope="module")
def clean_texts(sample):
    """Return held-out texts that contain no PII."""
    held_out_df = sample.filter(
        "doc_id % 4 = 0 AND NOT text RLIKE '[0-9@]' AND length(text) > 700"
    )
    return [row.text for row in held_out_df.orderBy("doc_id").collect()]


@settings(max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (1é٣", "1.2", "0255.", "256", "b@c.d", "55555", TEST_CARD_NUMBER]
        )
    )
)
def test_pattern_spans_match_reference(parts):
    assert find_pattern_spans("".join(parts)) == reference_pii_spans("".join(parts))


def test_patterns_handle_very_long_character_runs():
    text = "a" * 500_000 + " @ " + "9" * 500_000 + ".1.1.1 " + "0" * 9000 + ".1.1.1"
    assert find_pattern_spans(text) == [("ip", len(text) - 9006, len(text))]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstmCrf(
        *(rng.normal(0, 0.5, param.shape) for param in BiLstmCrf.random(5, 3, 2, 2))
    )
    symbols = rng.integers(5, size=(6, 4))
    tags = rng.integers(3, size=(6, 4))
    loss, gradients = network.gradients(symbols, tags)
    for weights, gradient in zip(network, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            numerical_gradient = (network.gradients(symbols, tags)[0] - loss) / 1e-6
            weights[index] -= 1e-6
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)


@pytest.mark.parametrize("seed", range(30))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, (3, 6))
    transitions = rng.normal(0, 1, (3, 3))

    def score_path(path):
        return scores[path, range(6)].sum() + sum(
            transitions[pair] for pair in pairwise([0, *path, 0])
        )

    decoded_path = viterbi_decode(scores, transitions, np.zeros(6, bool))
    assert tuple(decoded_path) == max(product(range(3), repeat=6), key=score_path)


def test_tagger_detects_unseen_pii_formats_across_window_boundaries(
    spark, network, clean_texts
):
    rng = random.Random(0)
    pii_examples = [
        ("email", "thonre.51 [at] mail7 [dot] example [dot] com"),
        ("phone", "(202) 555-0142"),
        ("phone", "202-555-0199"),
        ("ip", "192[.]0[.]2[.]44"),
    ]
    rows, expected = [], set()
    for start in range(205, 265):
        text, (kind, pii_text) = (
            rng.choice(clean_texts),
            pii_examples[start % len(pii_examples)],
        )
        rows.append((start, f"{text[: start - 1]} {pii_text} {text[start:]}"))
        expected.add((start, kind, start, start + len(pii_text), True))
    actual = find_pii(make_documents_df(spark, rows), network).collect()
    actual = {(row.doc_id, *span) for row in actual for span in row.spans}
    assert len(actual & expected) >= 0.9 * len(actual | expected)


def test_texts_without_pii_are_unchanged(spark, network, clean_texts):
    texts = [
        *clean_texts,
        "In 2019, 3.50 of 1,200,000 were sold at 12:30 under version 2.0.",
    ]
    actual = find_pii(make_documents_df(spark, enumerate(texts)), network).collect()
    assert [row.redacted for row in sorted(actual)] == texts


def test_find_pii_handles_edge_cases(spark, network, clean_texts):
    long_text = (clean_texts[0] + " ") * (400_000 // len(clean_texts[0]))
    rows = [
        (1, None),
        (2, ""),
        (None, f"🙂é {TEST_CARD_NUMBER}"),
        (None, f"🙂é {TEST_CARD_NUMBER}"),
        (3, "a@192.0.2.1"),
    ]
    result_df = find_pii(
        make_documents_df(spark, [*rows, (4, f"{long_text}b@example.org")]), network
    )
    assert [
        (row.doc_id, [*map(tuple, row.spans)], row.redacted)
        for row in result_df.collect()
    ] == [
        (1, [], ""),
        (2, [], ""),
        *[(None, [("card", 3, 22, False)], "🙂é <card>")] * 2,
        (3, [("email", 0, 11, False), ("ip", 2, 11, False)], "<email>"),
        (
            4,
            [("email", len(long_text), len(long_text) + 13, False)],
            f"{long_text}<email>",
        ),
    ]


def test_falls_back_to_patterns_without_labelled_spans(spark, network):
    assert train_tagger(build_training_snippets(make_documents_df(spark, []))) is None
    assert (
        train_tagger(
            build_training_snippets(make_documents_df(spark, [(1, None), (2, "plain")]))
        )
        is None
    )
    assert (
        find_pii(make_documents_df(spark, [(1, TEST_CARD_NUMBER)]), None)
        .first()
        .redacted
        == "<card>"
    )
    assert find_pii(make_documents_df(spark, []), network).isEmpty()
