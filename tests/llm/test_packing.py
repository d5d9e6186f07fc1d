import base64
import os
import random
from collections import Counter, defaultdict
from itertools import islice
from pathlib import Path

import pytest

from panelkit.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    count_tokens,
    fill_sequences,
    pack_documents,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns


def make_token_counts_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint")
    )


def test_uses_best_fit_rather_than_first_fit():
    assert pack_best_fit([7, 4, 4, 2], {10: 1}) == [
        (0, 10, 0),
        (1, 10, 0),
        (1, 10, 4),
        (1, 10, 8),
    ]


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert pack_best_fit([4, 4], {4: 5, 8: 9}) == [(0, 8, 0), (0, 8, 4)]
    assert pack_best_fit([4, 4], {4: 4, 8: 9}) == [(0, 4, 0), (1, 4, 0)]


def test_bins_shrink_to_fit_contents():
    assert pack_best_fit([6, 6, 6], {6: 8, 10: 10}) == [(0, 6, 0), (1, 6, 0), (2, 6, 0)]


def test_packs_each_token_exactly_once_with_little_padding(spark):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.lognormvariate(6.3, 1)) + 1) for doc_id in range(6000)]
    rows += [
        (-1, 8192),
        (-2, 1_000_000),
        (None, 9),
        (-3, None),
        (-4, 0),
        *[(-5, 300)] * 2000,
    ]
    packed_df = pack_documents(make_token_counts_df(spark, rows), pieces_per_shard=2500)
    chunks = packed_df.collect()
    expected = [
        (n, start, min(8192, size - start))
        for n, size in rows
        for start in range(0, size or 0, 8192)
    ]
    assert Counter(chunk[:3] for chunk in chunks) == Counter(expected)

    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.position):
        assert chunk.position == sum(
            prev_chunk.n_tokens for prev_chunk in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        num_tokens = sum(chunk.n_tokens for chunk in sequence)
        min_capacity = min(size for size in SEQUENCE_COSTS if size >= num_tokens)
        assert {chunk.capacity for chunk in sequence} == {min_capacity}
    total_capacity = sum(sequence[0].capacity for sequence in sequences.values())
    assert sum(chunk.n_tokens for chunk in chunks) > 0.99 * total_capacity
    assert_same_rows(
        pack_documents(make_token_counts_df(spark, rows[::-1]), pieces_per_shard=2500),
        chunks,
    )


def test_duplicate_chunks_are_distributed_evenly_across_shards(spark):
    packed_df = pack_documents(
        make_token_counts_df(spark, [(None, 8)] * 995), {8: 1}, pieces_per_shard=100
    )
    shard_sizes = Counter(chunk.sequence_id % 10 for chunk in packed_df.collect())
    assert sorted(shard_sizes.values()) == [99] * 5 + [100] * 5


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_sequences_decode_to_original_texts(spark, configure, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    vocab = [*(base64.b64decode(line.split()[0]) for line in lines), b"<end>"]
    rng = random.Random(1)
    long_texts = {
        n: generate_text(rng, rng.randint(1, 90), "ka lö 水 ne") for n in range(60)
    }
    long_texts[60] = generate_text(rng, 9000)
    short_rows = [
        (None, None),
        (None, ""),
        (None, "one"),
        (None, "two"),
        (-1, "red"),
        (-1, "blue"),
    ]
    short_rows += [(-2, "the same row")] * 400
    docs_df = make_documents_df(spark, [*long_texts.items(), *short_rows])

    decoded_chunks = []
    for row in fill_sequences(
        docs_df, {16: 20, 64: 70}, pieces_per_shard=150
    ).collect():
        assert len(row.tokens) == row.capacity
        tokens = (vocab[token_id] for token_id in row.tokens)
        decoded_chunks += [
            (n, start, b"".join(islice(tokens, size))) for n, start, size in row.pieces
        ]
        assert set(tokens) <= {b"<end>"}
    for doc_id, text in long_texts.items():
        doc_chunks = sorted(
            (start, data) for n, start, data in decoded_chunks if n == doc_id
        )
        assert b"".join(data for _, data in doc_chunks).decode() == f"{text}<end>"
    short_row_counts = Counter(
        (n, data.decode()) for n, _, data in decoded_chunks if n not in long_texts
    )
    assert short_row_counts == Counter(
        (n, f"{text or ''}<end>") for n, text in short_rows
    )


def test_counts_tokens_in_edge_case_texts(spark):
    rows = [
        (1, "Hello world"),
        (1, "Hello world"),
        (2, None),
        (None, ""),
        (3, " the" * 200_000),
    ]
    rows += [(4, "<|endoftext|>"), (5, " " * 2_000_000), (6, "a" * 1_000_000)]
    expected = [
        (1, 3),
        (1, 3),
        (2, 1),
        (None, 1),
        (3, 200_001),
        (4, 8),
        (5, 2_000_001),
        (6, 250_001),
    ]
    assert_same_rows(count_tokens(make_documents_df(spark, rows)), expected)


def test_handles_empty_input_and_rejects_empty_costs(spark):
    assert pack_documents(count_tokens(make_documents_df(spark, []))).isEmpty()
    assert fill_sequences(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        pack_documents(make_token_counts_df(spark, []), costs={})
