"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import map_groups, map_texts
from panelkit.llm.corpus import doc_id, compute_group_count, text_or_empty
from panelkit.operators.lookups import find_hot_keys, join_lookup
from panelkit.storage.scratch import materialize, materialize_table

# The cost of training on one sequence of each length, in tokens: a fixed overhead, the tokens
# themselves, and attention, which is quadratic in the length.
SEQUENCE_COSTS = {
    size: 128 + size + size**2 / 65536 for size in (512, 1024, 2048, 4096, 8192)
}
CHUNKS_PER_SHARD = 20_000

# Default file name and pre-tokenization pattern for the public 50,000-token byte-level BPE vocabulary.
_RANKS_FILE = "byte_bpe_50k.tiktoken"
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The tokenizer fails on very long runs, so split its input, at token boundaries where possible.
_TEXT_SEGMENT_PATTERN = re.compile(
    r".{1,16384}(?:\Z|(?<=\S)(?=[ \n]))|.{1,16384}", re.DOTALL
)

_CHUNK_COLUMNS = ("doc_id", "start", "n_tokens")
_PLACEMENT_COLUMNS = ("sequence_id", "capacity", "position")


def count_tokens(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, the BPE token count of each full text including EOS.

    ``ranks_file`` is a tiktoken vocabulary and defaults to the 50,000-token one in the
    ``TOKENIZER_DIR`` directory. It is serialized with the job, so executors need no local copy. A
    null or empty text has only the EOS token. A run of over 16,384 characters without a word
    boundary is encoded in segments of that length.
    """
    return _encode_documents(docs, _load_vocabulary(ranks_file), len, "n_tokens bigint")


def pack_documents(
    lengths_df: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign every token of every document (``doc_id``, ``n_tokens``) to exactly one sequence.

    ``costs`` maps each allowed sequence length to its cost. Only documents over the maximum length
    are split, into full-length chunks and a remainder. Each output row is one chunk: its ``doc_id``,
    token offset ``start`` and ``n_tokens``, and its assigned ``sequence_id``, ``capacity`` and
    ``position``. Chunks are hash-partitioned into shards of about ``pieces_per_shard``, which
    `pack_best_fit` packs independently; this wastes about one sequence per shard.

    Ties are broken by ID, so the result does not depend on the input partitioning. Duplicate rows
    are each packed, and null IDs are treated like any other. A null or non-positive length produces
    no chunks. Other columns are ignored, and empty input returns no rows.
    """
    chunks = _split_into_chunks(
        lengths_df.select(doc_id(), F.col("n_tokens").cast("bigint")), costs
    )
    return _pack_chunks(
        materialize(chunks.groupBy(*_CHUNK_COLUMNS).count()), costs, pieces_per_shard
    )


def fill_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
    ranks_file: str | None = None,
) -> DataFrame:
    """Tokenize each full text once, pack as in `pack_documents`, and return the padded sequences.

    Each row has ``sequence_id``, ``capacity``, exactly that many ``tokens``, and ``pieces``, the
    ordered chunks (``doc_id``, ``start``, ``n_tokens``) a trainer needs for attention masking. The
    highest vocabulary ID plus one is both the EOS and the padding token. No aggregation group is
    larger than one sequence.

    A null or empty text has only the EOS token, and long texts are split. Rows keep their own tokens
    even if their IDs are null or shared, with ties broken by content hash. Duplicate rows are each
    packed, other columns are ignored, and empty input returns no rows.
    """
    vocabulary = _load_vocabulary(ranks_file)
    encoded_df = _encode_documents(
        docs, vocabulary, partial(np.array, dtype=np.int32), "tokens array<int>"
    )
    chunks = _split_into_chunks(
        encoded_df.withColumn("n_tokens", F.array_size("tokens").cast("bigint")), costs
    )
    chunks = chunks.withColumn(
        "tokens", F.slice("tokens", F.col("start") + 1, "n_tokens")
    )
    chunk_counts = (
        chunks.groupBy(*_CHUNK_COLUMNS, "tokens")
        .count()
        .withColumn("content", F.xxhash64("tokens"))
    )
    chunk_counts = materialize_table(chunk_counts)

    # A struct join key makes the ID comparison null-safe.
    join_key = F.struct(*_CHUNK_COLUMNS, "content").alias("kind")
    packed_df = _pack_chunks(
        chunk_counts.drop("tokens"), costs, pieces_per_shard
    ).select(join_key, *_PLACEMENT_COLUMNS)
    hot_keys = find_hot_keys(
        chunk_counts.select(join_key, "count"), ["kind"], F.col("count")
    )
    joined_df = join_lookup(
        packed_df,
        chunk_counts.select(join_key, "tokens"),
        ["kind"],
        stored=True,
        hot=hot_keys,
    )
    chunk_struct = F.struct(
        "position", F.col("kind").dropFields("content").alias("piece"), "tokens"
    )
    sequences = joined_df.groupBy("sequence_id", "capacity")
    sequences = sequences.agg(F.sort_array(F.collect_list(chunk_struct)).alias("parts"))
    tokens = F.flatten("parts.tokens")
    pad_length = (F.col("capacity") - F.array_size(tokens)).cast("int")
    padded = F.concat(
        tokens, F.array_repeat(F.lit(_eos_token_id(vocabulary)), pad_length)
    )
    return sequences.select(
        "sequence_id",
        "capacity",
        padded.alias("tokens"),
        F.col("parts.piece").alias("pieces"),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return (bin ID, final bin capacity, offset) for each of ``sizes``, given in descending order.

    Each chunk goes into the open bin, of any capacity, where it leaves the least free space. If
    none fits, a new bin is opened with the capacity that has the lowest cost per token, counting
    only the tokens still available to fill it. Finally, each bin is resized to the cheapest
    capacity that holds its contents.
    """
    remaining_tokens = sum(sizes)
    bin_loads: list[int] = []
    open_bins: list[tuple[int, int]] = []
    placements = []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            candidates = (capacity for capacity in costs if capacity >= size)
            free_space = min(
                candidates,
                key=lambda cap: (costs[cap] / min(cap, remaining_tokens), cap),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        placements.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))

    capacities_by_cost = sorted(costs, key=lambda cap: (costs[cap], cap))
    capacities = [
        next(cap for cap in capacities_by_cost if cap >= load) for load in bin_loads
    ]
    return [(bin_id, capacities[bin_id], position) for bin_id, position in placements]


def _load_vocabulary(ranks_file: str | None) -> dict[bytes, int]:
    contents = Path(
        ranks_file or Path(os.environ["TOKENIZER_DIR"], _RANKS_FILE)
    ).read_bytes()
    entries = map(bytes.split, contents.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _eos_token_id(vocabulary: Mapping[bytes, int]) -> int:
    return max(vocabulary.values()) + 1


def _encode_documents(
    docs: DataFrame,
    vocabulary: dict[bytes, int],
    transform: Callable[[list[int]], object],
    output_schema: str,
) -> DataFrame:
    """Return ``doc_id`` and ``transform(tokens)`` per text, in the column ``output_schema`` defines."""

    def make_encoder():
        eos_id = _eos_token_id(vocabulary)
        encoding = tiktoken.Encoding(
            "packing",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=vocabulary,
            special_tokens={},
        )

        def encode(text: str) -> list[int]:
            encoded_segments = map(
                encoding.encode_ordinary, _TEXT_SEGMENT_PATTERN.findall(text)
            )
            return [*chain.from_iterable(encoded_segments), eos_id]

        return lambda texts: [[transform(encode(text)) for text in texts.to_pylist()]]

    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    return map_texts(texts, make_encoder, output_schema)


def _split_into_chunks(df: DataFrame, costs: Mapping[int, float]) -> DataFrame:
    """Explode rows into chunks (``start``, ``n_tokens``) of at most the maximum sequence length."""
    if not costs or min(costs) < 1:
        raise ValueError(
            "there must be at least one sequence length, and all must be positive"
        )
    max_length = F.lit(max(costs))
    length = F.col("n_tokens")
    starts = F.explode(F.sequence(F.lit(0), length - 1, max_length))
    chunks = df.filter(length > 0).withColumn("start", starts)
    return chunks.withColumn("n_tokens", F.least(length - F.col("start"), max_length))


def _pack_chunks(
    kinds: DataFrame, costs: Mapping[int, float], pieces_per_shard: int
) -> DataFrame:
    """Pack ``count`` copies of each distinct chunk in ``kinds``.

    Copies are distributed round-robin across shards as counts and only expanded into rows within
    each shard, so even a heavily duplicated chunk causes no skew.
    """
    shards = compute_group_count(
        kinds.agg(F.sum("count")).first()[0] or 0, pieces_per_shard
    )
    key_columns = kinds.drop("count").columns
    copies = F.col("count")
    salt = F.col("turn")
    salts = F.explode(F.sequence(F.lit(0), F.least(copies, F.lit(shards)) - 1))
    sharded_df = kinds.withColumn("turn", salts).select(
        *key_columns,
        F.ceil((copies - salt) / shards).alias("count"),
        ((F.pmod(F.xxhash64(*key_columns), F.lit(shards)) + salt) % shards).alias(
            "shard"
        ),
    )
    schema = ", ".join(f"{name} bigint" for name in (*key_columns, *_PLACEMENT_COLUMNS))
    return map_groups(
        sharded_df.groupBy("shard"), partial(_pack_shard, dict(costs), shards), schema
    )


def _pack_shard(costs: Mapping[int, float], shards: int, kinds: pa.Table) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in kinds.column_names if name != "n_tokens"
    ]
    kinds = kinds.sort_by([("n_tokens", "descending"), *tiebreakers])
    row_indices = np.repeat(np.arange(len(kinds)), kinds["count"].to_numpy())
    chunks = kinds.drop_columns(["count", "shard"]).take(row_indices)
    bin_ids, capacities, positions = np.array(
        pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
    ).T
    placements = bin_ids * shards + kinds["shard"][0].as_py(), capacities, positions
    return pa.table(
        [*chunks.columns, *placements], [*chunks.column_names, *_PLACEMENT_COLUMNS]
    )
