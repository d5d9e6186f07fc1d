"""Read-only maps from 64-bit hashes to rows of counts, as sorted arrays that workers memory-map.

A map is built in shards that fit in a task's memory. The shards are then merged into segments, so
a worker only maps a few large files. Within a shard, hashes are bucketed into slots by their upper
32 bits, only the lower 32 bits are stored, and rows are dictionary-encoded. This takes about six
bytes per entry. Lookups of missing hashes have a false positive rate of about 1 in 250 million.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyarrow import fs

from panelkit.llm.batches import hash_columns, mix64, run_starts

SHARDS_PER_VOLUME = 64

_ENTRIES_PER_SLOT = 16
_LOOKUP_BATCH_SIZE = 8192
_ALIGNMENT = 8


def shard_of(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (((mix64(hashes) >> 32) * num_shards) >> 32).view(np.int64)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


class Segment(NamedTuple):
    """The concatenated arrays of one or more shards. Offsets are relative to each shard's start."""

    sizes: np.ndarray  # number of slots, keys and rows per shard
    slots: (
        np.ndarray
    )  # start offset of each slot's entries, plus a final end offset per shard
    keys: np.ndarray  # lower 32 bits of each entry's hash, ascending within a slot
    codes: np.ndarray  # row index of each entry
    rows: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, fields: np.ndarray) -> Segment:
        """Build one shard from distinct hashes. ``fields`` has shape (num_fields, num_hashes)."""
        num_slots = len(hashes) // _ENTRIES_PER_SLOT + 1
        slot_ids = _slot_of(hashes, num_slots)
        order = np.argsort((slot_ids.view(np.uint64) << 32) | (hashes & 0xFFFFFFFF))
        encoded = pa.array(hash_columns(fields)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_idx = np.zeros(len(encoded.dictionary), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        return cls(
            np.array([[num_slots + 1, len(hashes), len(unique_idx)]]),
            downcast_unsigned(
                np.cumsum(np.bincount(slot_ids + 1, minlength=num_slots + 1))
            ),
            hashes[order].astype(np.uint32),
            downcast_unsigned(codes[order]),
            downcast_unsigned(fields[:, unique_idx].T),
        )

    @classmethod
    def open(cls, uri: str) -> Segment:
        """Load a segment from a URI.

        A ``file:`` URI is memory-mapped so that workers on the same machine share its pages. Other
        URIs are read into memory.
        """
        filesystem, path = _resolve_filesystem(uri)
        arrays = []
        with filesystem.open_input_file(path) as source:
            for _ in cls._fields:
                npy.read_magic(source)
                shape, _, dtype = npy.read_array_header_1_0(source)
                data = source.read_buffer(int(np.prod(shape)) * dtype.itemsize)
                arrays.append(np.frombuffer(data, dtype).reshape(shape))
                source.read(-source.tell() % _ALIGNMENT)
        return cls(*arrays)

    def find(self, shard_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash in its shard of this segment. Missing hashes get a row of zeros."""
        if not len(self.keys):
            return np.zeros((len(hashes), self.rows.shape[1]), np.int64)
        offsets = np.cumsum(self.sizes, axis=0) - self.sizes
        slot_offset, key_offset, row_offset = offsets.T.take(shard_ids, axis=1)
        slot_ids = slot_offset + _slot_of(hashes, self.sizes[:, 0].take(shard_ids) - 1)
        pos = key_offset + self.slots[slot_ids]
        end = key_offset + self.slots[slot_ids + 1]
        targets = hashes.astype(np.uint32)
        for bit in reversed(range(int((end - pos).max()).bit_length())):
            probe = pos + (1 << bit)
            pos += (1 << bit) * (
                (probe < end) & (self.keys.take(probe, mode="clip") <= targets)
            )
        found = (pos < end) & (self.keys.take(pos, mode="clip") == targets)
        row_idx = row_offset + self.codes.take(pos, mode="clip")
        return self.rows.take(row_idx, axis=0, mode="clip") * found[:, None]


def write_segment(uri: str, segments: Sequence[Segment]) -> None:
    """Stream segments into one file atomically, so retries and concurrent writes are safe."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as sink:
        for arrays in zip(*segments):
            dtype, shape = np.result_type(*arrays), (
                sum(map(len, arrays)),
                *arrays[0].shape[1:],
            )
            header = {"descr": dtype.str, "fortran_order": False, "shape": shape}
            npy.write_array_header_1_0(sink, header)
            for array in arrays:
                sink.write(array.astype(dtype).tobytes())
            sink.write(bytes(-sink.tell() % _ALIGNMENT))
    filesystem.move(temp_path, path)


class HashArray:
    """A complete hash map, loaded from the URIs of its segments."""

    def __init__(self, uris: Sequence[str]):
        self._volumes = [Segment.open(uri) for uri in uris]
        self._shards = sum(len(segment.sizes) for segment in self._volumes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return an array of shape (num_fields, num_hashes), with zeros for missing hashes."""
        first = self._volumes[0]
        shard_ids = shard_of(hashes, self._shards)
        order = np.argsort(downcast_unsigned(shard_ids), kind="stable")
        (segment_ids, shard_ids), hashes = (
            np.divmod(shard_ids[order], len(first.sizes)),
            hashes[order],
        )
        bounds = {
            *run_starts(segment_ids),
            *range(0, len(order), _LOOKUP_BATCH_SIZE),
            len(order),
        }
        result = np.empty((len(hashes), first.rows.shape[1]), np.int64)
        for start, end in pairwise(sorted(bounds)):
            segment = self._volumes[segment_ids[start]]
            result[order[start:end]] = segment.find(
                shard_ids[start:end], hashes[start:end]
            )
        return result.T


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))


def _slot_of(hashes: np.ndarray, num_slots: np.ndarray | int) -> np.ndarray:
    return ((hashes >> 32).view(np.int64) * num_slots) >> 32
