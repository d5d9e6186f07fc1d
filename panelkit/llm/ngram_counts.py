"""Aggregate n-gram counts across a Spark shuffle using compressed packets instead of rows.

A corpus has nearly as many distinct trigrams as words, so one Spark row per trigram would be several
times the size of the text. Instead, each task pre-aggregates its counts, sorts them by shard and
emits one compressed packet per shard. Even a frequent n-gram takes only one entry per packet.

With thousands of shards those packets would be tiny. Each task therefore writes to at most `FAN_OUT`
shard ranges, and relay stages repartition the packets of any range that covers multiple shards.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from panelkit.llm.batches import hash_columns, map_groups, run_starts
from panelkit.llm.corpus import compute_group_count
from panelkit.llm.hash_arrays import downcast_unsigned, shard_of

PACKET_SCHEMA = "shard bigint, packet binary"
FAN_OUT = 256

_CACHE_ENTRIES = 1 << 14


class NgramCounts(NamedTuple):
    """N-grams and their counts as unsigned integer arrays, with one column per n-gram."""

    grams: np.ndarray  # one row per word position
    fields: np.ndarray  # one row per count field

    def hashes(self) -> np.ndarray:
        return hash_ngrams(self.grams)

    def summed(self) -> NgramCounts:
        """Sum the counts by n-gram, returning one column per distinct n-gram."""
        hashes = self.hashes()
        order = np.argsort(hashes)
        group_starts = run_starts(hashes[order])
        sums = np.add.reduceat(
            self.fields.take(order, axis=1), group_starts, axis=1, dtype=np.uint64
        )
        return NgramCounts(
            self.grams.take(order[group_starts], axis=1), downcast_unsigned(sums)
        )


class ShardRouting(NamedTuple):
    """Routing for one shuffle stage, which sends packets to ranges of ``span`` shards each."""

    shards: int
    span: int

    @classmethod
    def first(cls, num_shards: int) -> ShardRouting:
        return cls(num_shards, num_shards).onward()

    def onward(self) -> ShardRouting:
        return ShardRouting(self.shards, compute_group_count(self.span, FAN_OUT))


def deliver(
    packets: DataFrame, route: ShardRouting, words: int, fields: int
) -> GroupedData:
    """Shuffle packets along ``route`` and group them by shard. Empty shards also get a group.

    Each range has as many relays as shards, so a relay holds about one shard's worth of data.
    Relay assignment is deterministic, so a retried task writes to the same relays.
    """
    while route.span > 1:
        relay_key = F.col("shard") + F.spark_partition_id() % route.span
        relay_groups = packets.withColumn("shard", relay_key).groupBy("shard")
        route = route.onward()
        packets = map_groups(
            relay_groups, partial(_relay, route, words, fields), PACKET_SCHEMA
        )
    all_shards_df = packets.sparkSession.range(route.shards).select(
        "id", F.lit(None).cast("binary")
    )
    return packets.union(all_shards_df).groupBy("shard")


def _relay(route: ShardRouting, words: int, fields: int, packets: pa.Table) -> pa.Table:
    return pa.table(to_packets(from_packets(packets, words, fields), route))


def hash_ngrams(words: Iterable[np.ndarray]) -> np.ndarray:
    """Apply `hash_columns` in chunks so that its repeated passes stay in the CPU cache."""
    words = list(words)
    starts = range(0, len(words[0]) + 1, _CACHE_ENTRIES)
    return np.concatenate(
        [
            hash_columns(row[start : start + _CACHE_ENTRIES] for row in words)
            for start in starts
        ]
    )


def to_packets(counts: NgramCounts, route: ShardRouting) -> pa.RecordBatch:
    """Sum and serialize counts into one packet per shard range, keyed by the range's first shard.

    Within a packet, n-grams are sorted by their first word, which is delta-encoded. Each byte plane
    of each array row is compressed as a separate block, since the high bytes are mostly zero.
    """
    counts = counts.summed()
    order = np.argsort(counts.grams[0])
    range_ids = downcast_unsigned(shard_of(counts.hashes(), route.shards) // route.span)
    order = order[np.argsort(range_ids[order], kind="stable")]
    packet_starts = run_starts(range_ids[order])
    first_words, *rows = (row[order] for row in (*counts.grams, *counts.fields))
    deltas = np.diff(first_words, prepend=first_words[:1])
    deltas[packet_starts] = first_words[packet_starts]

    rows = [deltas, *rows]
    widths = [(int(row.max(initial=0)).bit_length() + 7) // 8 for row in rows]
    planes = [
        (row >> (8 * byte)).astype(np.uint8)
        for row, width in zip(rows, widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(1)
    packets = []
    for start, end in pairwise([*packet_starts.tolist(), len(order)]):
        stream = compressor.compressobj(len(planes) * (end - start))
        parts = [bytes(widths)]
        for plane in planes:
            parts.append(stream.compress(plane[start:end]))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        packets.append(b"".join([*parts, stream.flush()]))
    columns = range_ids[order[packet_starts]].astype(np.int64) * route.span, pa.array(
        packets, pa.binary()
    )
    return pa.record_batch(list(columns), ["shard", "packet"])


def from_packets(packets: pa.Table, words: int, fields: int) -> NgramCounts:
    """Deserialize one shard's packets and sum their counts, skipping null packets."""
    decompressor = zstandard.ZstdDecompressor()
    num_rows = words + fields
    ngrams = [np.zeros((words, 0), np.uint8)]
    counts = [np.zeros((fields, 0), np.uint8)]
    for packet in packets["packet"].drop_null().to_numpy():
        widths = np.frombuffer(packet[:num_rows], np.uint8)
        planes = np.frombuffer(decompressor.decompress(packet[num_rows:]), np.uint8)
        planes = planes.reshape(widths.sum(), -1)
        rows = np.zeros((num_rows, planes.shape[1], 8), np.uint8)
        rows.transpose(0, 2, 1)[np.arange(8) < widths[:, None]] = planes
        rows = rows.view("<u8")[:, :, 0]
        np.cumsum(rows[0], out=rows[0])
        ngrams.append(downcast_unsigned(rows[:words]))
        counts.append(downcast_unsigned(rows[words:]))
    return NgramCounts(np.hstack(ngrams), np.hstack(counts)).summed()
