import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm.batches import true_runs
from panelkit.llm.substring_dedup import dedup_substrings
from panelkit.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text


def reference_substring_dedup(rows, min_length=50):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[offset : offset + min_length], doc_id)
    results = []
    for doc_id, data in rows:
        duplicate_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + min_length]] < doc_id
            ):
                duplicate_mask[offset : offset + min_length] = True
        spans = [
            (int(start), int(end)) for start, end in zip(*true_runs(duplicate_mask))
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return sorted(results, key=repr)


def run_substring_dedup(docs_df, **options):
    rows = dedup_substrings(docs_df, **options).collect()
    return sorted(
        ((r.doc_id, r.n_bytes, [*map(tuple, r.spans)], r.kept) for r in rows), key=repr
    )


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"a" * 20])),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [
        text[offset : offset + depth].ljust(depth, b"\0") for offset in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_minimum_duplicate_length_is_50_bytes(spark):
    passage = "".join(chr(code) for code in range(48, 98))
    docs_df = make_documents_df(
        spark, [(1, f"!{passage}!"), (2, f"..{passage}.."), (3, f"#{passage[1:]}#")]
    )
    assert [row[2:] for row in run_substring_dedup(docs_df)[1:]] == [
        ([(2, 52)], b"...."),
        ([], f"#{passage[1:]}#".encode()),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 9000, "uses_per_shard": 3},
        {"length": 17, "uses_per_shard": 8},
    ],
)
def test_matches_brute_force_on_edge_cases(spark, options):
    rng = random.Random(1)
    passage = generate_text(rng, 30)
    long_text = generate_text(rng, 9000, "é ß 中 a b cd 🙂 e")
    texts = [
        f"{generate_text(rng, rng.randint(0, 3))} {passage} {generate_text(rng, 2)}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        long_text[20000:],
        "a" * 5000,
        "a" * 50,
        "ab" * 3000,
        "ba" * 99,
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        "\0" * 70,
        "\0" * 51,
        passage[:50],
        passage[:49],
    ]
    rng.shuffle(texts)
    repeated_text = generate_text(rng, 20)
    rows = [
        *enumerate(texts),
        (None, passage),
        (-(2**63), passage[9:70]),
        (2**63 - 1, passage),
    ]
    rows += [
        (500, repeated_text * 2),
        (500, repeated_text * 2),
        (500, repeated_text),
        (None, repeated_text + "!"),
        (501, repeated_text),
    ]
    expected = reference_substring_dedup(rows, options.get("length", 50))
    assert run_substring_dedup(make_documents_df(spark, rows), **options) == expected


def test_matches_do_not_cross_document_boundaries(spark):
    left, right = (generate_text(random.Random(seed), 30)[:60] for seed in (2, 3))
    rows = [(1, left), (2, right), (3, left[20:] + right[:40]), (4, left), (5, right)]
    assert run_substring_dedup(
        make_documents_df(spark, rows)
    ) == reference_substring_dedup(rows)


def test_split_utf8_sequence_decodes_to_replacement_character(spark):
    result_df = dedup_substrings(
        make_documents_df(spark, [(1, "x" * 50 + "é"), (2, "x" * 50 + "è")])
    )
    row = result_df.filter("doc_id = 2").first()
    assert (row.kept, row.text) == (b"\xa8", "\ufffd")


@pytest.mark.parametrize("relayed", [False, True])
def test_matches_brute_force_on_sample(spark, data_root, monkeypatch, relayed):
    if relayed:
        monkeypatch.setattr("panelkit.llm.exchange.DIRECT_GROUPS", 0)
    docs_df = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    assert run_substring_dedup(
        docs_df, block_bytes=50_000
    ) == reference_substring_dedup(docs_df["doc_id", "text"].collect())


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "nothing else has this text, " * 3)]]
)
def test_input_without_cross_document_duplicates_is_unchanged(spark, rows):
    assert run_substring_dedup(
        make_documents_df(spark, rows)
    ) == reference_substring_dedup(rows)
