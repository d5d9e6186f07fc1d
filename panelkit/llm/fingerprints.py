"""Document fingerprinting with consistent weighted sampling (weighted MinHash; Ioffe, 2010).

Each text is represented as a vector of term weights. Each sample in its fingerprint selects a term
and a quantized level within that term's weight. Two texts produce the same sample with probability
equal to their weighted Jaccard similarity: the sum of the minimum weights divided by the sum of the
maximum weights.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import GOLDEN_GAMMA, map_texts, mix64, run_starts, split_words
from panelkit.llm.corpus import doc_id, text_or_empty

SAMPLES = 64

# Each sample is stored as a 16-bit hash, so distinct samples collide with probability 1/65,536.
_HEX_PER_SAMPLE = 4
_UNIFORM_BITS = 21


def fingerprint_documents(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` (four hex digits per sample) for every row.

    Texts are split into terms on ASCII whitespace, with A-Z lowercased. A term's weight is
    ``1 + ln(count)`` over the full text, regardless of length. The fingerprint depends only on the
    text, so duplicate rows get identical fingerprints. Ties in term weight are broken by hash.

    Null, empty and blank texts get an all-zero fingerprint. Null ids pass through, other columns
    are ignored, and empty input yields an empty result. No shuffle is required.
    """
    texts = docs.select(doc_id(), text_or_empty())
    return fingerprint_columns(texts, {"text": "fingerprint"}, samples)


def fingerprint_columns(
    df: DataFrame, column_map: Mapping[str, str], samples: int = SAMPLES
) -> DataFrame:
    """Replace text columns with their fingerprints. ``column_map`` maps input to output names."""

    def fingerprint_batch(*columns: pa.Array) -> list[pa.Array]:
        texts = pa.concat_arrays(columns).fill_null("").dictionary_encode()
        signatures = _signatures(texts.dictionary, samples)
        fingerprints = pa.array(
            [row.tobytes().hex() for row in signatures], pa.string()
        )
        return [
            fingerprints.take(indices)
            for indices in np.split(texts.indices.to_numpy(), len(columns))
        ]

    added_schema = ", ".join(f"`{name}` string" for name in column_map.values())
    return map_texts(
        df.drop(*set(column_map.values()) - set(column_map)),
        lambda: fingerprint_batch,
        added_schema,
        [*column_map],
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching fingerprint samples."""
    sample_pattern = F.lit("." * _HEX_PER_SAMPLE)
    left, right = (
        F.regexp_extract_all(side, sample_pattern, 0) for side in (left, right)
    )
    matches = F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    return F.array_size(matches) / F.array_size(left)


def _signatures(texts: pa.Array, samples: int) -> np.ndarray:
    """Return a signature matrix with one row of 16-bit samples per text."""
    signatures = np.zeros((len(texts), samples), ">u2")
    words = split_words(texts)
    vocab_size = len(words.vocabulary)
    doc_indices = np.repeat(np.arange(len(texts)), words.counts)
    doc_term_keys, counts = np.unique(
        doc_indices * vocab_size + words.codes, return_counts=True
    )
    if not len(doc_term_keys):
        return signatures

    # Most (term, count) pairs recur across many texts, so sample each distinct pair only once.
    unique_pairs, pair_indices = np.unique(
        counts * vocab_size + doc_term_keys % vocab_size, return_inverse=True
    )
    term_hashes = words.vocabulary[unique_pairs % vocab_size]
    log_weights = np.log1p(np.log(unique_pairs // vocab_size))
    doc_starts = run_starts(doc_term_keys // vocab_size)
    for sample_index, seed in enumerate(
        mix64(np.arange(1, samples + 1, dtype=np.uint64))
    ):
        sampling_keys = _sampling_keys(mix64(term_hashes ^ seed), log_weights)
        min_keys = np.minimum.reduceat(sampling_keys.take(pair_indices), doc_starts)
        signatures[words.counts > 0, sample_index] = min_keys & 0xFFFF
    return signatures


def _sampling_keys(seeds: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Return each weighted term's sort key for one sample.

    The term with the minimum key is selected. The low 16 bits hold a hash of the term and level.
    """
    u1, u2, beta = _hashes_to_uniforms(seeds, 3)
    u3, u4 = _hashes_to_uniforms(mix64(seeds + GOLDEN_GAMMA), 2)
    r, c = -np.log(u1 * u2), -np.log(u3 * u4)  # both Gamma(2, 1)
    level = np.floor(log_weights / r + beta)
    score = c * np.exp(r * (beta - level - 1))
    sample_hash = ((seeds + level.astype(np.uint64)) * GOLDEN_GAMMA) >> 48
    # Positive doubles sort in the same order as their bit patterns.
    return (score.view(np.uint64) >> 16 << 16) | sample_hash


def _hashes_to_uniforms(hashes: np.ndarray, count: int) -> list[np.ndarray]:
    """Derive up to three independent uniform values in the open interval (0, 1) from each hash."""
    num_bins = 1 << _UNIFORM_BITS
    shifted_hashes = (
        hashes.view(np.int64) >> (i * _UNIFORM_BITS) for i in range(count)
    )
    return [((bits & (num_bins - 1)) + 0.5) * (1 / num_bins) for bits in shifted_hashes]
