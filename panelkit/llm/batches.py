"""Arrow and NumPy helpers for batch processing inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``SLICE_BYTES``, unless a limit is already configured.

    Executors and their idle workers retain off-heap buffers sized for their largest batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)


def map_texts(
    df: DataFrame,
    make_transform: Callable[[], Callable[..., Sequence]],
    added_schema: str,
    input_cols: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``input_cols`` (text column first) with the columns in the DDL ``added_schema``.

    Each task calls ``make_transform`` once, then calls the returned function with one Arrow array
    per input column, a few megabytes of text at a time. Memory usage therefore grows only with the
    longest single text.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(added_schema)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = make_transform()
        for batch in iter_text_slices(batches, input_cols[0], slice_bytes):
            results = transform(*(batch[name] for name in input_cols))
            columns = [*(batch[field.name] for field in passthrough_fields), *results]
            yield pa.record_batch(columns, schema=arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_groups(
    groups: GroupedData, transform: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``applyInArrow`` with any callable. Spark itself requires a function with type hints."""

    def process_group(table: pa.Table) -> pa.Table:
        return transform(table)

    return groups.applyInArrow(process_group, schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    text_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with under ``slice_bytes`` of text each, not counting the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        starts = run_starts((np.cumsum(sizes) - sizes) // slice_bytes)
        yield from (
            batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)])
        )
    pa.default_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix with full avalanche, to uint64 values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash per row of the integer columns. The hash depends on column order."""
    hashes = np.zeros(1, np.uint64)
    for column in columns:
        hashes = mix64((hashes + GOLDEN_GAMMA) ^ column.astype(np.uint64, copy=False))
    return hashes


def sliding_window_columns(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return ``width`` columns whose rows are the sliding windows over ``values``."""
    num_windows = max(len(values) - width + 1, 0)
    return [values[shift : shift + num_windows] for shift in range(width)]


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts, flattened and dictionary-encoded."""

    vocabulary: np.ndarray  # 64-bit hash of each distinct word
    codes: np.ndarray  # vocabulary index of each word
    counts: np.ndarray  # number of words in each text

    @property
    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on ASCII whitespace. A null text yields no words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return TokenizedTexts(
        np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        ),
        encoded.indices.to_numpy()[non_empty],
        np.bincount(
            word_lists.value_parent_indices().to_numpy()[non_empty],
            minlength=len(texts),
        ),
    )
