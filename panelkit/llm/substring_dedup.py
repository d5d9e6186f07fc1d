"""Exact substring deduplication across documents, using many small suffix arrays.

A corpus-wide suffix array does not fit on one machine, and shuffling every byte n-gram would
multiply the data size by n. Instead, equal n-grams are first co-located in a cheaper way:

1. An n-gram's *anchor* is its minimizer: the minimum hash of its substrings of about n/2 bytes.
   Equal n-grams share an anchor and adjacent ones usually do, so anchors are far fewer than bytes.
2. Blocks of text exchange their distinct anchors. An n-gram whose anchor is in no other document is
   unique. Every other anchor is assigned an *owner*: the first chunk of text that contains it.
3. N-grams are partitioned by their anchor's owner. Those in a duplicated passage share an owner, so
   they are shuffled as one passage rather than individually.
4. A suffix array over each partition's passages makes equal n-grams adjacent. The longest common
   prefix (LCP) array then identifies exactly which also occur in a document with a smaller id.

Hot owners are split into shards to limit skew. The first occurrences within each shard remain
unresolved and go through another pass, each n-gram acting as its own anchor. Each such pass leaves
about a thousandth of an n-gram's copies. Hashes are only used for routing, so collisions cannot
cause false matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import (
    GOLDEN_GAMMA,
    hash_columns,
    map_groups,
    map_texts,
    mix64,
    run_starts,
    true_runs,
)
from panelkit.llm.corpus import (
    doc_id,
    compute_group_count,
    total_text_bytes,
    text_or_empty,
)
from panelkit.llm.exchange import Exchange
from panelkit.llm.suffix_array import (
    build_lcp_array,
    uint64_prefixes,
    build_suffix_array,
)
from panelkit.llm.workspace import workspace
from panelkit.storage.scratch import prepare_lookup

_STRINGS_PER_CHUNK = 2048
_BLOCKS_PER_BUCKET = 3
_ARRAYS_PER_BLOCK = 4
# Unresolved n-grams cost more: each is its own anchor, so neighbours share no anchor or passage.
_LOAD_PER_UNDECIDED_BYTE = 12
_CACHE_BYTES = 1 << 15
# This byte never occurs in UTF-8, so runs of a repeated byte stop at passage boundaries.
_SEPARATOR = b"\xff"

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_POSITION_SCHEMA = "doc_id bigint, text_hash bigint, start bigint"


@dataclass(frozen=True)
class _SearchConfig:
    """Configuration for one search pass."""

    length: int
    anchor_bytes: int
    blocks: int
    uses_per_shard: int

    @property
    def buckets(self) -> int:
        return compute_group_count(self.blocks, _BLOCKS_PER_BUCKET)

    @property
    def arrays(self) -> int:
        return self.blocks * _ARRAYS_PER_BLOCK


def dedup_substrings(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = 4 << 20,
    uses_per_shard: int = 1024,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``end``, as UTF-8 byte offsets), the ``kept`` bytes, and those bytes decoded as
    ``text``, with partial characters replaced by U+FFFD. Substrings are matched against the
    original input, may overlap and never span documents. ``block_bytes`` and ``uses_per_shard``
    limit memory per task and do not affect the result.

    Null text is treated as empty. Texts shorter than ``length`` are unchanged, and long texts are
    split across tasks. Repeats within one text or between rows with the same id, identical or not,
    do not count as duplicates. Rows with a null id are excluded from matching and left intact.
    Other columns are ignored, and empty input produces empty output.
    """
    if length < 8:
        raise ValueError("strings must be at least 8 bytes long")
    data = text_or_empty().cast("binary")
    texts = docs.select(
        doc_id(), F.xxhash64(data).alias("text_hash"), data.alias("data")
    )
    pieces = _split_into_chunks(texts, length)
    load_bytes = total_text_bytes(docs)
    anchor_bytes = 8 * max(1, length // 16)
    with workspace(docs.sparkSession) as store:
        duplicates = []
        while load_bytes or not duplicates:
            search = _SearchConfig(
                length,
                anchor_bytes,
                compute_group_count(load_bytes, block_bytes),
                uses_per_shard,
            )
            results = store(_run_search_pass(pieces, search))
            duplicates.append(results.filter(F.col("data").isNull()))
            pieces = results.filter(F.col("data").isNotNull()).drop("end")
            load_bytes = _LOAD_PER_UNDECIDED_BYTE * (
                pieces.agg(F.sum(F.length("data"))).first()[0] or 0
            )
            # Copies within one document never eliminate each other, so shards must grow to converge.
            anchor_bytes, uses_per_shard = length, 2 * uses_per_shard
        covered = F.collect_set(F.array("start", "end")).alias("covered")
        duplicates = prepare_lookup(
            reduce(DataFrame.union, duplicates).groupBy(_DOCUMENT_KEY).agg(covered)
        )

    joined = texts.join(duplicates, _DOCUMENT_KEY, "left")
    n_bytes = F.length("data").cast("bigint").alias("n_bytes")
    deduplicated = map_texts(
        joined.select(
            "doc_id",
            n_bytes,
            "data",
            F.flatten(F.sort_array("covered")).alias("covered"),
        ),
        lambda: _remove_ranges,
        "spans array<struct<start: bigint, end: bigint>>, kept binary",
        ["data", "covered"],
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _split_into_chunks(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping chunks so that each n-gram is fully contained in exactly one."""
    last_start = F.length("data").cast("bigint") - length
    starts = F.explode(F.sequence(F.lit(0), last_start, F.lit(_STRINGS_PER_CHUNK)))
    pieces = texts.filter(F.col("doc_id").isNotNull() & (last_start >= 0)).withColumn(
        "start", starts
    )
    chunk_data = F.substring(
        "data", F.col("start") + 1, _STRINGS_PER_CHUNK + length - 1
    )
    return pieces.withColumn("data", chunk_data)


def _run_search_pass(pieces: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the chunks' duplicate ranges (null ``data``) and unresolved ranges (with ``data``)."""
    block_id = F.pmod(F.xxhash64(*_DOCUMENT_KEY, "start"), F.lit(search.blocks))
    blocks = pieces.withColumn("block", block_id).groupBy("block")
    asked = Exchange.among(
        search.blocks, keys=np.uint32, pieces=np.uint16, uses=np.int32
    )
    told = Exchange.among(search.blocks, keys=np.uint32, homes=np.int64, uses=np.int64)
    anchors = map_groups(blocks, partial(_list_anchors, search, asked), asked.schema)
    shared = map_groups(
        asked.deliver(anchors),
        partial(_assign_shared_anchors, asked, told),
        told.schema,
    )
    passages = blocks.cogroup(told.deliver(shared)).applyInArrow(
        partial(_extract_passages, search, told),
        f"{_POSITION_SCHEMA}, data binary, array bigint, sharded boolean",
    )
    result_schema = f"{_POSITION_SCHEMA}, end bigint, data binary"
    return map_groups(
        passages.groupBy("array"),
        partial(_find_duplicate_ranges, search.length),
        result_schema,
    )


def _concat_chunks(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the separator-terminated chunks as one buffer, with chunk offsets and the end offset."""
    parts = pieces["data"].to_numpy()
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(pieces["data"]).to_numpy() + 1)]
    )
    return np.frombuffer(_SEPARATOR.join([*parts, b""]), np.uint8), offsets


def _minimizer_hashes(data: np.ndarray, search: _SearchConfig) -> np.ndarray:
    """Return each n-gram's minimum hash over its substrings of length ``anchor_bytes``."""
    words = uint64_prefixes(data, search.length) * GOLDEN_GAMMA
    last_offset = search.anchor_bytes - 8
    words ^= words >> 29
    hashes = words[last_offset:]
    for offset in range(0, last_offset, 8):
        hashes = hashes * GOLDEN_GAMMA + words[offset : offset + len(hashes)]
    window_size = 1
    target_size = search.length - search.anchor_bytes + 1
    while window_size < target_size:
        step = min(window_size, target_size - window_size)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size = window_size + step
    return hashes


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, search: _SearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, chunk index, start and exclusive end of each run of same-anchor n-grams.

    An anchor's upper 32 bits identify the bucket where it is compared with other blocks' anchors.
    """
    start_limits = offsets[1:] - search.length
    forced_breaks = np.zeros(len(data), bool)
    forced_breaks[offsets[:-1]] = forced_breaks[start_limits] = forced_breaks[
        ::_CACHE_BYTES
    ] = True
    starts, hashes = [], []
    for batch_start in range(0, len(data), _CACHE_BYTES):
        breaks = forced_breaks[batch_start : batch_start + _CACHE_BYTES]
        minimizers = _minimizer_hashes(
            data[batch_start : batch_start + _CACHE_BYTES + search.length], search
        )[: len(breaks)]
        breaks[1:] |= minimizers[1:] != minimizers[:-1]
        break_idx = np.flatnonzero(breaks)
        starts.append(break_idx + batch_start)
        hashes.append(mix64(minimizers[break_idx]))
    starts = np.concatenate(starts)
    hashes = np.concatenate(hashes)
    chunk_idx = np.repeat(
        np.arange(len(start_limits)), np.diff(np.searchsorted(starts, offsets))
    )
    valid_idx = np.flatnonzero(starts < start_limits[chunk_idx])
    anchors = ((hashes >> 32) % search.buckets << 32) | (hashes & 0xFFFFFFFF)
    return (
        anchors[valid_idx],
        chunk_idx[valid_idx],
        starts[valid_idx],
        starts[valid_idx + 1],
    )


def _list_anchors(search: _SearchConfig, asked: Exchange, pieces: pa.Table) -> pa.Table:
    """Send a block's distinct anchors to their buckets, each with its first chunk and use count.

    The count is negated if all uses are in a single document.
    """
    # Sort so that chunk indices are deterministic across task retries.
    pieces = pieces.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEY, "start")])
    anchors, chunk_idx, starts, ends = _anchor_runs(*_concat_chunks(pieces), search)
    order = np.argsort(anchors)
    group_starts = run_starts(anchors[order])
    anchors = anchors[order[group_starts]]
    chunk_idx = chunk_idx[order]
    first_chunk = np.minimum.reduceat(chunk_idx, group_starts)
    last_chunk = np.maximum.reduceat(chunk_idx, group_starts)
    use_counts = np.add.reduceat(
        (ends - starts)[order] // search.length + 1, group_starts
    )
    doc_ids = pieces["doc_id"].to_numpy()
    use_counts[doc_ids[first_chunk] == doc_ids[last_chunk]] *= -1
    return asked.send(
        pieces["block"][0].as_py(),
        anchors >> 32,
        anchors & 0xFFFFFFFF,
        first_chunk,
        use_counts,
    )


def _assign_shared_anchors(
    asked: Exchange, told: Exchange, lists: pa.Table
) -> pa.Table:
    """Find a bucket's shared anchors and send their owners and total use counts to their blocks."""
    block_ids, keys, chunk_idx, use_counts = asked.receive(lists)
    owners = (block_ids << 16) | chunk_idx

    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    block_counts = np.diff(group_starts, append=len(keys))
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.repeat(np.arange(len(group_starts)), block_counts)
    shared_idx = np.flatnonzero((use_counts > 0) | (block_counts[group_ids] > 1))
    owners = np.minimum.reduceat(owners[order], group_starts)[group_ids[shared_idx]]
    use_counts = np.add.reduceat(
        np.abs(use_counts[order]), group_starts, dtype=np.int64
    )[group_ids[shared_idx]]
    return told.send(
        lists["receiver"][0].as_py(),
        block_ids[shared_idx],
        keys[shared_idx],
        owners,
        use_counts,
    )


def _extract_passages(
    search: _SearchConfig, told: Exchange, pieces: pa.Table, shared: pa.Table
) -> pa.Table:
    """Extract a block's shared-anchor n-grams, merging adjacent ones with the same routing key."""
    buckets, keys, owners, use_counts = told.receive(shared)
    shared_anchors = (buckets.astype(np.uint64) << 32) | keys
    data, offsets = _concat_chunks(pieces)
    anchors, *runs = _anchor_runs(data, offsets, search)
    match_idx = pc.index_in(anchors, pa.array(shared_anchors)).fill_null(-1).to_numpy()
    match_idx, chunk_idx, starts, ends = (
        values[match_idx >= 0] for values in (match_idx, *runs)
    )

    owners = owners[match_idx]
    use_counts = use_counts[match_idx]
    # Round up to a power of two so that a passage's anchors usually get the same shard count.
    shard_counts = (
        2 ** np.ceil(np.log2(np.maximum(use_counts / search.uses_per_shard, 1)))
    ).astype(np.uint64)
    salts = hash_columns(pieces[name].to_numpy() for name in (*_DOCUMENT_KEY, "start"))
    routing_keys = hash_columns([owners, shard_counts, salts[chunk_idx] % shard_counts])

    is_passage_start = np.ones(len(routing_keys), bool)
    is_passage_start[1:] = (routing_keys[1:] != routing_keys[:-1]) | (
        starts[1:] != ends[:-1]
    )
    starts = starts[is_passage_start]
    ends = ends[np.roll(is_passage_start, -1)] + search.length - 1
    return pa.table(
        _places(pieces, offsets, starts)
        | {
            "data": _slice_byte_ranges(data, starts, ends),
            "array": (routing_keys[is_passage_start] % search.arrays).astype(np.int64),
            "sharded": shard_counts[is_passage_start] > 1,
        }
    )


def _find_duplicate_ranges(length: int, passages: pa.Table) -> pa.Table:
    """Return byte ranges that duplicate an earlier document or may still match in another shard."""
    data, offsets = _concat_chunks(passages)
    sizes = np.diff(offsets)
    is_full_ngram = np.arange(len(data)) < np.repeat(offsets[1:] - length, sizes)
    doc_ranks = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )

    suffix_array = build_suffix_array(data, length)
    group_starts = np.flatnonzero(build_lcp_array(data, suffix_array, length) < length)
    suffix_doc_ranks = np.where(
        is_full_ngram, np.repeat(doc_ranks, sizes), len(doc_ranks)
    )[suffix_array]
    min_doc_ranks = np.repeat(
        np.minimum.reduceat(suffix_doc_ranks, group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffix_array] = suffix_doc_ranks > min_doc_ranks

    def build_ranges(mask: np.ndarray, include_data: bool) -> pa.Table:
        starts, ends = true_runs(mask & is_full_ngram)
        ends = ends + length - 1
        locations = _places(passages, offsets, starts)
        texts = (
            _slice_byte_ranges(data, starts, ends)
            if include_data
            else pa.nulls(len(ends), pa.binary())
        )
        return pa.table(
            locations | {"end": locations["start"] + ends - starts, "data": texts}
        )

    is_sharded = np.repeat(passages["sharded"].to_numpy(), sizes)
    return pa.concat_tables(
        [
            build_ranges(is_duplicate, False),
            build_ranges(is_sharded & ~is_duplicate, True),
        ]
    )


def _places(
    pieces: pa.Table, offsets: np.ndarray, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Map positions in the concatenated chunks to document keys and offsets within the document."""
    chunk_idx = np.searchsorted(offsets, positions, "right") - 1
    locations = {
        name: pieces[name].to_numpy()[chunk_idx] for name in (*_DOCUMENT_KEY, "start")
    }
    return locations | {"start": locations["start"] + positions - offsets[chunk_idx]}


def _slice_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    raw = data.tobytes()
    return pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _remove_ranges(texts: pa.Array, covered: pa.Array) -> tuple[list, list]:
    """Return each text's merged spans and retained bytes, given sorted, flattened start/end pairs."""
    all_spans, retained_bytes = [], []
    for data, bounds in zip(texts.to_pylist(), covered.to_numpy(zero_copy_only=False)):
        spans: list[tuple[int, int]] = []
        for start, end in [] if bounds is None else bounds.reshape(-1, 2).tolist():
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], end)
            else:
                spans.append((start, end))
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        all_spans.append(spans)
        retained_bytes.append(
            b"".join(data[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        )
    return all_spans, retained_bytes
