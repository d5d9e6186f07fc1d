"""Detect PII with regex patterns supplemented by a character-level BiLSTM-CRF.

The network is trained on labelled spans, either annotated manually or generated by
`build_training_snippets`, which augments regex matches with common obfuscations such as
``ann [at] example [dot] org``. It then tags every character of the corpus to find PII that the
patterns miss.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, digits, punctuation

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import map_texts, run_starts
from panelkit.llm.corpus import (
    doc_id,
    compute_group_count,
    total_text_bytes,
    text_or_empty,
)
from panelkit.llm.lstm_crf import BiLstmCrf, viterbi_decode
from panelkit.llm.pii_patterns import KINDS, Span, is_plausible, find_pattern_spans

_SPAN_SCHEMA = "kind: string, start: bigint, end: bigint"

# ID 0 is padding, 1 is any unknown character and 2 is any digit. Letters are case-insensitive.
_ALPHABET = ascii_lowercase + punctuation + " \n"
_CHAR_TO_ID = dict.fromkeys(digits, 2) | {
    char: char_id for char_id, char in enumerate(_ALPHABET, 3)
}
_CHAR_ID_TABLE = np.array(
    [_CHAR_TO_ID.get(chr(code).lower(), 1) for code in range(129)], np.uint8
)

_SNIPPET_CHARS = 72
_SNIPPETS_PER_FORM = 6
# Each window scores only its core characters and uses a margin on either side as context.
_CORE_CHARS, _MARGIN_CHARS = 256, 32
_WINDOW_BATCH_SIZE = 1024
# Decoding uses about 70 bytes of memory per character.
_SLICE_BYTES = 1 << 20

# Alternative PII formats for augmentation, and non-PII numbers as negatives. Each # is a digit.
_AT_SIGNS = ("@", " @ ", " [at] ", " (at) ", "[at]", "(at)")
_DOTS = (".", " [dot] ", " (dot) ", "[.]", "(.)")
_PII_FORMATS = {
    "card": ("#### #### #### ####", "####-####-####-####", "#### ###### #####"),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### ####",
        "+###########",
    ),
}
_NON_PII_FORMATS = (
    "####",
    "##.##",
    "#.#.#",
    "####-##-##",
    "##/##/####",
    "#,###,###",
    "##:##",
    "(####)",
)


def build_training_snippets(docs: DataFrame, sample_bytes: int = 32 << 20) -> DataFrame:
    """Build training rows (``text``, ``spans``) from a corpus sample of about ``sample_bytes``.

    Regex matches yield snippets with the match unchanged, augmented, and replaced by a non-PII
    number. Each text also yields snippets around randomly chosen numbers and at a random offset.
    """
    num_buckets = compute_group_count(total_text_bytes(docs), sample_bytes)
    sample_df = docs.select(_text()).filter(
        F.pmod(F.xxhash64("text"), F.lit(num_buckets)) == 0
    )
    snippets_df = map_texts(
        sample_df,
        lambda: lambda texts: [
            [list(_generate_snippets(text)) for text in texts.to_pylist()]
        ],
        f"snippets array<struct<text: string, spans: array<struct<{_SPAN_SCHEMA}>>>>",
    )
    return snippets_df.select(F.inline("snippets"))


def train_tagger(
    examples: DataFrame, max_examples: int = 8000, steps: int = 800
) -> BiLstmCrf | None:
    """Train the network on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Texts are split into snippets, and up to ``max_examples`` distinct snippets are collected in
    hash order, half with spans and half without. Returns None if there are no spans.
    """
    starts = F.sequence(
        F.lit(0), F.greatest(F.length("text") - 1, F.lit(0)), F.lit(_SNIPPET_CHARS)
    )
    shifted_spans = F.transform(
        "spans",
        lambda span: F.struct(
            span.kind, span.start - F.col("at"), span.end - F.col("at")
        ),
    ).cast(f"array<struct<{_SPAN_SCHEMA}>>")
    snippet_spans = F.filter(
        shifted_spans, lambda span: (span.end > 0) & (span.start < _SNIPPET_CHARS)
    )
    snippets_df = examples.select(_text(), "spans").withColumn("at", F.explode(starts))
    snippets_df = snippets_df.select(
        F.substring("text", F.col("at") + 1, _SNIPPET_CHARS).alias("text"),
        F.coalesce(snippet_spans, F.array()).alias("spans"),
    )
    sorted_df = snippets_df.distinct().orderBy(F.xxhash64("text", "spans"))
    has_spans = F.array_size("spans") > 0
    positive, negative = (
        sorted_df.filter(cond).take(max_examples // 2)
        for cond in (has_spans, ~has_spans)
    )
    if not positive:
        return None

    char_ids, tags = np.zeros((2, _SNIPPET_CHARS, len(positive + negative)), np.uint8)
    for column, (text, spans) in enumerate(positive + negative):
        # Alternate right and left padding, since a text may start or end inside a window.
        left_pad = (_SNIPPET_CHARS - len(text)) * (column % 2)
        char_ids[left_pad : left_pad + len(text), column] = _encode_chars(text)
        for kind, start, end in spans:
            begin_tag = 1 + 2 * KINDS.index(kind)
            tags[left_pad + max(start, 0) : left_pad + end, column] = begin_tag + 1
            tags[left_pad + max(start, 0), column] -= start >= 0
    network = BiLstmCrf.random(
        len(_ALPHABET) + 3, 1 + 2 * len(KINDS), cells=12, features=7
    )
    return network.fitted(char_ids, tags, steps)


def find_pii(docs: DataFrame, network: BiLstmCrf | None) -> DataFrame:
    """Return ``doc_id``, the detected PII ``spans`` and the ``redacted`` text for each row.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``learned``
    flag that is true if it came from the network rather than a regex. Spans are sorted by kind, then
    start. All regex spans are kept, even where two kinds overlap. Predicted spans are added only if
    they overlap no regex span and pass the same digit validation.

    Texts of any length are processed in overlapping windows. Each character takes its scores from
    the window whose core contains it, and Viterbi decoding runs over the whole text, so spans are
    not split at window boundaries. Ties between tags resolve to the non-PII tag.

    A null text is treated as empty and has no spans. Null IDs and duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    output_schema = (
        f"spans array<struct<{_SPAN_SCHEMA}, learned: boolean>>, redacted string"
    )
    texts = docs.select(doc_id(), _text())
    return map_texts(
        texts,
        lambda: partial(_detect_and_redact, network),
        output_schema,
        slice_bytes=_SLICE_BYTES,
    )


def _text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _encode_chars(text: str) -> np.ndarray:
    return _CHAR_ID_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


def _generate_snippets(text: str) -> Iterator[tuple[str, list[Span]]]:
    # All digits share one character ID, so the network cannot learn checksums.
    rng = random.Random(text)
    spans = find_pattern_spans(text, checksums=False)

    def make_snippet(
        start: int, end: int, replacement: str, kind: str | None
    ) -> tuple[str, list[Span]]:
        """Return a snippet and its spans, with ``replacement`` substituted for ``text[start:end]``."""
        context_chars = max(_SNIPPET_CHARS - len(replacement), 0)
        snippet_start = max(start - rng.randint(0, context_chars), 0)
        length_delta = len(replacement) - (end - start)
        candidates = [Span(kind, start, end + length_delta)] if kind else []
        candidates += [span for span in spans if span.start < start]
        candidates += [
            Span(k, a + length_delta, b + length_delta) for k, a, b in spans if a >= end
        ]
        snippet = (
            text[snippet_start:start]
            + replacement
            + text[end : end + context_chars - (start - snippet_start)]
        )
        snippet_end = snippet_start + len(snippet)
        overlapping = (
            span
            for span in candidates
            if snippet_start < span.end and span.start < snippet_end
        )
        return snippet, [
            Span(k, a - snippet_start, b - snippet_start) for k, a, b in overlapping
        ]

    for kind, start, end in rng.sample(spans, min(len(spans), 20)):
        for _ in range(_SNIPPETS_PER_FORM):
            yield make_snippet(start, end, text[start:end], kind)
            yield make_snippet(
                start, end, _augment_match(kind, text[start:end], rng), kind
            )
            yield make_snippet(
                start, end, _augment_match(kind, text[start:end], rng), kind
            )
            yield make_snippet(
                start, end, rng.choice(_NON_PII_FORMATS).replace("#", "0"), None
            )
    number_offsets = [match.start() for match in regex.finditer("[0-9]+", text)]
    for offset in [
        rng.randint(0, len(text)),
        *rng.sample(number_offsets, min(len(number_offsets), 4)),
    ]:
        yield make_snippet(offset, offset, "", None)


def _augment_match(kind: str, matched_text: str, rng: random.Random) -> str:
    if kind == "email":
        local_part, _, domain = matched_text.partition("@")
        local_part = rng.choice(
            [local_part, regex.sub("[^A-Za-z]", "", local_part) or local_part]
        )
        domain = rng.choice([domain, ".".join(domain.split(".")[-2:])])
        return (
            local_part + rng.choice(_AT_SIGNS) + domain.replace(".", rng.choice(_DOTS))
        )
    if kind == "ip":
        return matched_text.replace(".", rng.choice(_DOTS))
    return rng.choice(_PII_FORMATS[kind]).replace("#", "0")


def _detect_and_redact(
    network: BiLstmCrf | None, texts: pa.Array
) -> tuple[list, list[str]]:
    texts = texts.to_pylist()
    all_spans, redacted = [], []
    for text, predicted_spans in zip(
        texts, _tag_texts(network, texts) if network else [[]] * len(texts)
    ):
        regex_spans = find_pattern_spans(text)
        regex_mask = np.zeros(len(text) if predicted_spans else 0, bool)
        for _, start, end in regex_spans:
            regex_mask[start:end] = True
        predicted_spans = [
            Span(kind, start, end)
            for kind, start, end in predicted_spans
            if not regex_mask[start:end].any() and is_plausible(kind, text[start:end])
        ]
        spans = [(*span, False) for span in regex_spans] + [
            (*span, True) for span in predicted_spans
        ]
        all_spans.append(
            sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
        )
        redacted.append(_redact(text, regex_spans + predicted_spans))
    return all_spans, redacted


def _tag_texts(network: BiLstmCrf, texts: list[str]) -> list[list[Span]]:
    """Predict spans by decoding the texts as one padded sequence, with separate windows per text."""
    lengths = np.fromiter(map(len, texts), np.int64)
    window_counts = -(-(lengths + _MARGIN_CHARS) // _CORE_CHARS)
    offsets = _CORE_CHARS * (np.cumsum(window_counts) - window_counts)
    padded_ids = np.zeros(
        _CORE_CHARS * window_counts.sum() + 2 * _MARGIN_CHARS, np.uint8
    )
    char_ids = padded_ids[_MARGIN_CHARS:-_MARGIN_CHARS]
    for offset, text in zip(offsets, texts):
        char_ids[offset : offset + len(text)] = _encode_chars(text)

    windows = np.lib.stride_tricks.sliding_window_view(
        padded_ids, _CORE_CHARS + 2 * _MARGIN_CHARS
    )
    windows = windows[::_CORE_CHARS]
    scores = np.empty((len(network.bias), len(windows), _CORE_CHARS), np.float32)
    for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        emissions = network.emissions(np.ascontiguousarray(windows[batch_slice].T))
        for tag, tag_scores in enumerate(scores):
            tag_scores[batch_slice] = emissions[_MARGIN_CHARS:-_MARGIN_CHARS, tag].T
    tags = viterbi_decode(
        scores.reshape(len(scores), -1), network.transitions, char_ids == 0
    )

    # BIO encoding: odd tags begin a span and nonzero even tags continue it.
    pii_indices = np.flatnonzero(tags)
    kinds = (tags[pii_indices] - 1) // 2
    starts = np.union1d(
        run_starts(pii_indices - np.arange(len(pii_indices))), run_starts(kinds)
    )
    starts = np.union1d(starts, np.flatnonzero(tags[pii_indices] % 2))
    spans: list[list[Span]] = [[] for _ in texts]
    for kind, position, length in zip(
        kinds[starts], pii_indices[starts], np.diff(starts, append=len(pii_indices))
    ):
        text_index = np.searchsorted(offsets, position, "right") - 1
        start = int(position - offsets[text_index])
        spans[text_index].append(Span(KINDS[kind], start, start + int(length)))
    return spans


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind}>"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
