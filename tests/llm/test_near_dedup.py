import math
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelkit.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    estimate_jaccard,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    reference_tokenize,
    generate_text,
)


def reference_near_dedup(rows):
    shingle_sets = []
    for _, text in rows:
        words = reference_tokenize(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        component_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def make_numbered_words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "Two  Words"),
        (6, "two\x0bwords\r\n"),
    ],
    *[
        (7, "É b"),
        (8, "é b"),
        (9, "a\xa0b"),
        (10, "a b"),
        (11, "x " * 500),
        (12, "x x x x x"),
    ],
    *[
        (13, make_numbered_words(0, 9)),
        (13, make_numbered_words(0, 9)),
        (13, make_numbered_words(50, 9)),
        (None, make_numbered_words(0, 9)),
    ],
    (None, "all alone"),
]


@given(
    st.sets(st.integers(-30, 30), min_size=1), st.sets(st.integers(-30, 30), min_size=1)
)
def test_jaccard_estimate_is_intersection_fraction_of_union_sketch(left, right):
    sketch = np.array([(sorted(right) + [0] * 8)[:8]])
    union_sketch = set(sorted(left | right)[:8])
    estimates = estimate_jaccard(np.array(sorted(left)), sketch, np.array([len(right)]))
    assert estimates.tolist() == [len(union_sketch & left & right) / len(union_sketch)]


def test_estimate_false_negative_rate_is_negligible_at_threshold():
    k = SimilarityConfig().sketch_size
    min_matches = math.ceil(
        SimilarityConfig().min_estimate * SimilarityConfig().sketch_size
    )
    assert (
        sum(math.comb(k, n) * 0.75**n * 0.25 ** (k - n) for n in range(min_matches))
        < 1e-7
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    rows = [(1, make_numbered_words(0, 404)), (2, make_numbered_words(0, 304))]
    rows += [(3, make_numbered_words(1000, 404)), (4, make_numbered_words(1000, 303))]
    rows += [
        (30 - step, make_numbered_words(2000 + 10 * step, 104)) for step in range(20)
    ]
    component_ids = dict(
        find_near_duplicates(make_documents_df(spark, rows))[
            "doc_id", "component_id"
        ].collect()
    )
    assert component_ids == {1: 1, 2: 1, 3: 3, 4: 4} | dict.fromkeys(range(11, 31), 11)


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(tile_shingles=4000)]
)
def test_matches_brute_force_on_large_components_and_edge_cases(spark, likeness):
    rng = random.Random(4)
    original = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [replace_random_words(rng, original, rng.randint(0, 9)) for _ in range(120)]
    texts += [replace_random_words(rng, text, 2) for text in texts[:50]]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(0, 50))}" for _ in range(100)
    ]
    texts += [replace_random_words(rng, text, 1) for text in texts[-30:] * 2]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 700),
        replace_random_words(rng, long_text, 1500),
    ]
    rng.shuffle(texts)
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, rows), likeness),
        reference_near_dedup(rows),
    )


def test_matches_brute_force_on_sample_data(spark, data_root):
    docs_df = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    assert_same_rows(
        find_near_duplicates(docs_df),
        reference_near_dedup(docs_df["doc_id", "text"].collect()),
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_keeps_one_row_per_component_and_preserves_columns(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    duplicates = {
        (6, "two\x0bwords\r\n"),
        (12, "x x x x x"),
        (None, make_numbered_words(0, 9)),
    }
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df["doc_id", "text"], set(EDGE_CASE_ROWS) - duplicates)


def test_retained_documents_are_not_shuffled(spark):
    rows = [
        (1, make_numbered_words(0, 50)),
        (2, make_numbered_words(0, 49)),
        (3, make_numbered_words(100, 50)),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert (
        "Exchange hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(deduped_df["doc_id", "text"], rows[::2])


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(percent=10, sketch_size=16)
