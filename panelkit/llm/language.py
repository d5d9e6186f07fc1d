"""Compression-based language identification.

Each language is modelled by a zstandard raw-content dictionary: a sample of its text that the
compressor can back-reference. A text is assigned the language whose dictionary compresses it best.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import limit_arrow_batch_size
from panelkit.llm.corpus import doc_id, compute_group_count, row_struct, text_or_empty
from panelkit.storage.scratch import materialize

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_EXCERPT_BYTES = 256
_OVERSAMPLING = 4
# Beyond a few kilobytes, matches within the text dominate and mask differences between languages.
_CHUNK_BYTES = 2048
_COMPRESSION_LEVEL = 6
# Without padding, a short chunk would be stored uncompressed, at the same size for every language.
_PADDING = bytes(64)
_NON_LETTERS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


def train_dictionaries(
    docs: DataFrame, dictionary_bytes: int = 256 << 10, max_languages: int = 250
) -> dict[str, bytes]:
    """Train a dictionary for each non-null ``lang``, in descending order of total text size.

    ``dictionary_bytes`` limits the sample size per language. Distinct excerpts are sampled by
    content hash from all of the language's text, so the result is independent of ids and
    partitioning. Languages with no text are skipped. Raises ``ValueError`` if there are more than
    ``max_languages`` labels.
    """
    text_bytes = text_or_empty().cast("binary").alias("data")
    labelled = docs.where(F.col("lang").isNotNull() & (text_or_empty() != ""))
    sizes = materialize(
        labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"))
    )
    if sizes.count() > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")

    starts = F.sequence(F.lit(1), F.length("data"), F.lit(_EXCERPT_BYTES))
    sample_key = F.shiftrightunsigned(F.xxhash64("excerpt"), 11) / float(1 << 53)
    sample = (
        labelled.select("lang", text_bytes)
        .join(F.broadcast(sizes), "lang")
        .withColumn("start", F.explode(starts))
        .select(
            "lang",
            "size",
            F.substring("data", "start", _EXCERPT_BYTES).alias("excerpt"),
        )
        .where(sample_key * F.col("size") < _OVERSAMPLING * dictionary_bytes)
        .distinct()
    )
    running_bytes = F.sum(F.length("excerpt")).over(
        Window.partitionBy("lang").orderBy(sample_key, "excerpt")
    )
    selected = sample.withColumn("filled", running_bytes).where(
        F.col("filled") <= dictionary_bytes
    )
    excerpts: dict[str, list[str]] = {}
    for row in sorted(
        selected.collect(), key=lambda row: (-row.size, row.lang, row.filled)
    ):
        excerpts.setdefault(row.lang, []).append(row.excerpt.decode(errors="ignore"))
    return {lang: _normalize_text(" ".join(parts)) for lang, parts in excerpts.items()}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of each row from its text alone.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``rejected``. The score is the margin: the best
    language's relative reduction in compressed size compared with the runner-up. The empty
    dictionary is always a candidate for runner-up. Rows below ``min_margin`` are rejected but still
    report the best language. Ties resolve to the language listed first, with a score of 0.

    Long texts are compressed in chunks without truncation. A text that is null or has no letters is
    labelled ``und``, scores 0 and is rejected, as is every text if ``dictionaries`` is empty. Null
    and duplicate ids pass through, other columns are ignored, and empty input gives empty output.
    """
    prediction = _predict_language(docs, dictionaries, min_margin).alias("verdict")
    return docs.select(doc_id(), prediction).select("doc_id", "verdict.*")


def keep_identified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows that `identify_languages` accepts, unchanged and without a shuffle."""
    scored = docs.select(
        row_struct(), _predict_language(docs, dictionaries, min_margin).alias("verdict")
    )
    return scored.where(~F.col("verdict.rejected")).select("row.*")


def _predict_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    languages = list(dictionaries)
    contents = [*dictionaries.values(), b""]

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = [_build_compressor(content) for content in contents]

        def predict(text: str) -> tuple[str, float, bool]:
            if not languages or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, True
            best_idx, margin = _select_best_compressor(
                _normalize_text(text), compressors
            )
            return languages[best_idx], margin, margin < min_margin

        for texts in batches:
            yield pd.DataFrame(
                map(predict, texts), columns=["lang_pred", "score", "rejected"]
            )

    limit_arrow_batch_size(docs.sparkSession)
    return classify(F.make_valid_utf8(text_or_empty()))


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and drop ASCII digits and punctuation, which carry no language signal."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split(), b""]
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _select_best_compressor(
    data: bytes, compressors: list[zstandard.ZstdCompressor]
) -> tuple[int, float]:
    """Return the index of the best compressor and its margin over the runner-up.

    The last compressor is a baseline: it can be the runner-up but is never selected.
    """
    step = compute_group_count(len(data), compute_group_count(len(data), _CHUNK_BYTES))
    chunks = [
        data[start : start + step] + _PADDING for start in range(0, len(data), step)
    ]
    sizes = [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]
    best_idx = int(np.argmin(sizes[:-1]))
    best_size = sizes.pop(best_idx)
    return best_idx, max(0.0, 1 - best_size / min(sizes))
