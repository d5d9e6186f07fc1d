import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelkit.llm.hash_arrays import HashArray, Segment, shard_of, write_segment
from panelkit.llm.ngram_counts import (
    NgramCounts,
    ShardRouting,
    from_packets,
    to_packets,
)
from panelkit.llm.ngram_model import NgramModel, score_documents, train_ngram_model
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, reference_tokenize, generate_text

START, END = " start", " end"
SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "base_score", "score"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of textbook modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        self.words = Counter(ngram[-1] for ngram in self.counts[order].elements())
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: self.estimate(Counter(c.values())) for n, c in self.counts.items()
        }
        self.totals = Counter()
        self.spare = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.spare[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def estimate(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = (
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            )
            if min(discounts) > 0:
                return 0, *discounts
        return 0, 0.5, 1, 1.5

    def grams(self, text):
        tokens = [START] * (self.order - 1) + reference_tokenize(text) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        count = self.counts[len(ngram)][ngram]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.spare[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def scores(self, rows):
        smoothed_total = self.words.total() + 0.1 * (len(self.words) + 1)
        for doc_id, text in rows:
            counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
            base_score = sum(
                math.log10((count + 0.1) / smoothed_total) for count in counts
            )
            score = sum(
                math.log10(self.probability(ngram)) for ngram in self.grams(text)
            )
            yield doc_id, len(counts), sum(map(bool, counts)), base_score, score


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_array_returns_stored_values_and_zero_for_missing_keys(tmp_path, size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, size + 500, np.uint64)
    stored_hashes = hashes[:size]
    fields = rng.choice([1, 7, 2**40], (2, size))
    shard_masks = (shard_of(stored_hashes, 3) == shard_id for shard_id in range(3))
    shards = [Segment.of(stored_hashes[mask], fields[:, mask]) for mask in shard_masks]
    write_segment(f"file:{tmp_path}/a", shards[:2])
    write_segment(f"file:{tmp_path}/b", shards[2:])
    actual = HashArray([f"file:{tmp_path}/a", f"file:{tmp_path}/b"]).find(hashes)
    assert (actual[:, :size] == fields).all() and not actual[:, size:].any()


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 300, 2**64 - 1])] * 2, st.integers(1, 2**40))
    )
)
def test_packet_round_trip_sums_counts_per_ngram(entries):
    table = np.array(entries, np.uint64).reshape(-1, 3).T
    aggregated = from_packets(
        pa.table(to_packets(NgramCounts(table[:2], table[2:]), ShardRouting(3, 1))),
        2,
        1,
    )
    expected = Counter()
    for *ngram, count in entries:
        expected[tuple(ngram)] += count
    assert (
        dict(
            zip(map(tuple, aggregated.grams.T.tolist()), aggregated.fields[0].tolist())
        )
        == expected
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_matches_reference_model_on_edge_case_rows(spark, monkeypatch, order):
    # Lower the limits so that even a few shards need multiple relays and span multiple volumes.
    monkeypatch.setattr("panelkit.llm.ngram_counts.FAN_OUT", 3)
    monkeypatch.setattr("panelkit.llm.ngram_model.SHARDS_PER_VOLUME", 3)
    rng = random.Random(order)
    train_rows = [
        (n, generate_text(rng, rng.randint(1, 80), "a B c É")) for n in range(60)
    ]
    train_rows += [
        (60, None),
        (61, ""),
        (None, " \t"),
        train_rows[0],
        (62, generate_text(rng, 20_000, "a b é")),
    ]
    rows = [
        *train_rows,
        (70, "never seen\x0cbefore"),
        (71, generate_text(rng, 50, "a b d")),
    ]
    model = train_ngram_model(
        make_documents_df(spark, train_rows), order, shard_bytes=6000
    )
    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    assert (model.tokens, model.vocabulary) == (
        reference.words.total(),
        len(reference.words),
    )
    assert_same_rows(
        score_documents(make_documents_df(spark, rows), model)[SCORE_COLUMNS],
        reference.scores(rows),
    )


def test_saved_trigram_model_matches_reference_on_sample_data(
    spark, data_root, tmp_path
):
    docs_df = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))[
        "doc_id", "text"
    ]
    train_df = docs_df.filter("doc_id % 4 > 0")
    model_dir = str(tmp_path / "a model")
    train_ngram_model(train_df, folder=model_dir, shard_bytes=60_000)
    reference = ReferenceKneserNey([row.text for row in train_df.collect()], 3)
    scored_df = score_documents(docs_df, NgramModel.load(spark, model_dir))
    assert_same_rows(scored_df[SCORE_COLUMNS], reference.scores(docs_df.collect()))
    base_score, score = (
        scored_df.filter("doc_id % 4 = 0").groupBy().sum("base_score", "score").first()
    )
    assert score > base_score
    with pytest.raises(FileExistsError):
        train_ngram_model(train_df, folder=model_dir)


def test_model_on_hadoop_only_filesystem_gives_same_scores(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n, generate_text(random.Random(n), 40)) for n in range(5)]
    )
    model = train_ngram_model(docs_df, folder=str(tmp_path / "trigrams"))
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.models.link./all", tmp_path.as_uri())
    remote_model = NgramModel.load(spark, "viewfs://models/all/trigrams")
    assert remote_model.folder.startswith("viewfs:")
    assert_same_rows(
        score_documents(docs_df, remote_model), score_documents(docs_df, model)
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(
        [generate_text(random.Random(seed), 200, "a b c") for seed in range(9)], 3
    )
    for context in [
        (START, START),
        ("a", "b"),
        ("unknown", "a"),
        ("unknown", "unknown"),
    ]:
        total = sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unknown"]
        )
        assert total == pytest.approx(1)


def test_empty_input(spark):
    model = train_ngram_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).isEmpty()
    scored_df = score_documents(make_documents_df(spark, [(1, "a b")]), model)
    assert_same_rows(scored_df, [(1, 3, 0, 0.0, 0.0, 1.0)])
