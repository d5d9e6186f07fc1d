import random
import re
from collections import Counter
from itertools import product

import pytest

from panelkit.llm.decontaminate import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    with_simhash,
    join_within_hamming_radius,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id bigint, text string")
    )


def similarities(text, item):
    """Return the item's weighted Jaccard similarity to the item-length window at each word offset."""

    def count_shingles(words):
        return Counter(zip(*(words[shift:] for shift in range(5))))

    words, item_words = (re.findall(r"[^\W_]+", s.lower()) for s in (text, item))
    target = count_shingles(item_words)
    starts = range(1 - len(item_words), len(words))
    windows = {
        start: count_shingles(words[max(start, 0) : start + len(item_words)])
        for start in starts
    }
    return {
        start: (window & target).total() / (window | target).total()
        for start, window in windows.items()
    }


def signed(value):
    return value - (value >> 63 << 64)


def test_simhash_is_bitwise_majority(spark):
    rng = random.Random(0)
    windows = [
        [signed(rng.getrandbits(64)) for _ in range(size)] for size in range(1, 32, 2)
    ]
    df = spark.createDataFrame(enumerate(windows), "id int, window array<bigint>")
    expected = (
        signed(
            sum(
                (2 * sum(h >> bit & 1 for h in window) > len(window)) << bit
                for bit in range(64)
            )
        )
        for window in windows
    )
    assert_same_rows(with_simhash(df), enumerate(expected))


@pytest.mark.parametrize(("radius", "blocks"), [(7, 4), (3, 4), (5, 3), (3, 2)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, radius, blocks):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(40)]
    bit_flips = (
        rng.sample(range(64), rng.randint(radius - 1, radius + 1)) for _ in range(2000)
    )
    probes = {rng.choice(targets) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    result_df = join_within_hamming_radius(
        spark.createDataFrame(
            [(signed(probe),) for probe in probes], "fingerprint bigint"
        ),
        spark.createDataFrame(
            [(signed(target),) for target in targets], "target bigint"
        ),
        MatchConfig(radius=radius, blocks=blocks),
    )
    expected_pairs = (
        (a, b) for a in probes for b in targets if (a ^ b).bit_count() <= radius
    )
    assert_same_rows(
        result_df.distinct(), (map(signed, pair) for pair in expected_pairs)
    )
    assert not uses_python_udf(result_df)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(index_rows=60_000)])
def test_detects_quoted_items_at_any_length_and_offset(spark, matching):
    rng = random.Random(1)
    items = {length: generate_text(rng, length) for length in [*range(5, 45), 70, 900]}
    cases = [(length, offset) for length in items for offset in range(4)]
    texts = (
        f"{generate_text(rng, offset)}\n“{items[length].upper()}”!"
        for length, offset in cases
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, items.items()), matching
    )
    assert_same_rows(
        result_df,
        ((doc_id, True, [length], 1.0) for doc_id, (length, _) in enumerate(cases)),
    )


def test_edited_and_truncated_items_against_brute_force(spark):
    rng = random.Random(2)
    items = [generate_text(rng, rng.randint(15, 120)) for _ in range(300)] + [
        "a b c " * 12
    ]
    texts, starts = [], []
    for item in items:
        prefix_length = rng.randint(0, 9)
        num_truncated = rng.randint(0, 2)
        quote = replace_random_words(rng, item, rng.randint(0, 2)).split()[
            num_truncated:
        ]
        texts.append(
            " ".join([generate_text(rng, prefix_length), *quote, generate_text(rng, 3)])
        )
        starts.append(prefix_length - num_truncated)
    docs_df = make_documents_df(spark, enumerate(texts))
    detected = find_contamination(
        docs_df, make_benchmark_df(spark, enumerate(items))
    ).filter("contaminated")
    detected = dict(detected["doc_id", "similarity"].collect())

    exact_scores = list(map(similarities, texts, items))
    expected_ids = {
        doc_id
        for doc_id, scores in enumerate(exact_scores)
        if max(scores.values()) >= 0.75
    }
    assert (
        detected.keys() <= expected_ids
        and len(detected) >= 0.97 * len(expected_ids)
        and 150 < len(expected_ids) < 280
    )
    for doc_id, similarity in detected.items():
        assert (
            similarity in exact_scores[doc_id].values()
            and similarity >= exact_scores[doc_id][starts[doc_id]]
        )


def test_detects_all_near_matches_regardless_of_edit_position(spark):
    # The benchmark items and their corrupted quotes are synthetic.
    rng = random.Random(4)
    items = [generate_text(rng, length) for length in range(15, 60)] + [
        generate_text(rng, 50, "zo vy")
    ]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        for num_removed, num_added in product(range(4), repeat=2):
            words = item.split()
            position = rng.choice([len(words) // 2, rng.randrange(len(words))])
            words[position : position + num_removed] = replace_random_words(
                rng, generate_text(rng, num_added), num_added
            ).split()
            text = " ".join(
                [
                    generate_text(rng, rng.choice([0, 1, 2, 3, 70])),
                    *words,
                    generate_text(rng, 3),
                ]
            )
            if (max_similarity := max(similarities(text, item).values())) >= 0.75:
                expected.append((len(texts), True, [item_id], max_similarity))
            texts.append(text)
    docs_df = make_documents_df(spark, enumerate(texts))
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, enumerate(items))
    ).filter("contaminated")
    assert sorted(result_df.collect()) == expected and len(expected) > 250


def test_edge_case_rows(spark):
    rng = random.Random(3)
    item = generate_text(rng, 20)
    other_item = generate_text(rng, 30)
    long_text = generate_text(rng, 60_000)
    at_threshold = " ".join(item.split()[:16])
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "too short"),
        (None, "x"),
        (None, "x"),
    ]
    clean_rows += [(5, " ".join(item.split()[:15]))]
    contaminated_rows = [
        (3, f"{long_text} {item}"),
        (None, f"{item} {other_item}"),
        (6, at_threshold),
        (6, at_threshold),
    ]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows)
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (None, other_item), (2, None), (3, "too short")]
    )
    expected = [
        (3, True, [1], 1.0),
        (None, True, [None, 1], 1.0),
        *[(6, True, [1], 0.75)] * 2,
    ]
    expected += [(doc_id, False, [], 0.0) for doc_id, _ in clean_rows]
    assert_same_rows(find_contamination(docs_df, benchmark_df), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df["doc_id", "text"], clean_rows)


def test_empty_tables(spark):
    rows = [(1, "one two three four five")]
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
