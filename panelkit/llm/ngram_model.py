"""An interpolated, modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark counts the n-grams of all training texts without pruning. The task that aggregates a shard
writes it as a sorted hash array and emits the counts for the next lower order: each n-gram adds a
distinct predecessor to its suffix and a successor to its prefix. Sharding by the hash of the whole
n-gram avoids skew from frequent words or contexts. Scoring needs no shuffle: workers memory-map the
arrays and look up their n-grams.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. Each text is
left-padded with ``order - 1`` start tokens.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelkit.llm.batches import (
    limit_arrow_batch_size,
    map_groups,
    map_texts,
    sliding_window_columns,
    split_words,
    iter_text_slices,
)
from panelkit.llm.corpus import (
    doc_id,
    compute_group_count,
    total_text_bytes,
    text_or_empty,
)
from panelkit.llm.hash_arrays import (
    SHARDS_PER_VOLUME,
    HashArray,
    Segment,
    downcast_unsigned,
    write_segment,
)
from panelkit.llm.ngram_counts import (
    PACKET_SCHEMA,
    NgramCounts,
    ShardRouting,
    deliver,
    from_packets,
    hash_ngrams,
    to_packets,
)
from panelkit.llm.workspace import releasing_shuffles
from panelkit.storage.filesystem import HadoopPath
from panelkit.storage.scratch import create_temp_dir

# A space is never a word, so its hash can be reserved for the end token.
_END_HASH = np.uint64(xxh3_64_intdigest(b" "))
# ID 0 is reserved for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
# Lower-order n-grams have five counts: the continuation count (distinct predecessors) and, as a
# context, the total successor count and the number of successors with a count of 1, 2 and 3+.
_LOWER_ORDER_FIELDS = 5
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_UNIGRAM_SMOOTHING = 0.1
_NGRAM_SHARDS_PER_WORD_SHARD = 4
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class NgramModel:
    """Metadata for a trained model: array file locations, discounts and corpus statistics."""

    folder: str
    files: list[
        list[str]
    ]  # volume files for the vocabulary, then for each order from unigrams up
    discounts: list[list[float]]  # per order, for counts of 1, 2 and 3+
    tokens: int
    vocabulary: int
    unigram_total: int
    unigram_discounted: float

    @property
    def order(self) -> int:
        return len(self.discounts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        model_dir = HadoopPath(spark, folder)
        return cls(
            **json.loads((model_dir / _METADATA_FILE).read_text())
            | {"folder": model_dir.qualified()}
        )


def train_ngram_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 6 << 20,
) -> NgramModel:
    """Train a model on the full ``text`` of every row and save it to a new shared ``folder``.

    Without a folder, the model is kept only for the lifetime of the application. One shard is
    created per ``shard_bytes`` of text, which bounds task memory and does not affect the scores. A
    null or empty text contributes only its end token, and duplicate rows are counted each time. An
    order with too few counts to estimate its discounts falls back to 0.5, 1 and 1.5.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    model_dir = HadoopPath(spark, folder or create_temp_dir(spark, "ngrams"))
    if model_dir.names():
        raise FileExistsError(f"{model_dir} is not empty")
    model_dir.make_folder()
    folder, texts = model_dir.qualified(), docs.select(text_or_empty())
    num_ngram_shards = compute_group_count(total_text_bytes(docs), shard_bytes)
    num_word_shards = compute_group_count(
        num_ngram_shards, _NGRAM_SHARDS_PER_WORD_SHARD
    )
    # Array 0 is the vocabulary, and array n holds the n-grams.
    routes = [
        ShardRouting.first(num_word_shards if n < 2 else num_ngram_shards)
        for n in range(order + 1)
    ]

    limit_arrow_batch_size(spark)
    with model_dir.working_folder("words") as staging_dir:
        staging_uri = staging_dir.qualified()
        word_packets = texts.mapInArrow(partial(_count_words, routes[0]), PACKET_SCHEMA)
        shard_groups = deliver(word_packets, routes[0], words=1, fields=1)
        _run_job(
            map_groups(
                shard_groups,
                partial(_store_words, staging_uri, num_word_shards),
                PACKET_SCHEMA,
            )
        )
        merged = [_merge_shards(spark, staging_uri, folder, 0, num_word_shards)]

    with model_dir.working_folder("grams") as staging_dir:
        staging_uri = staging_dir.qualified()
        vocab_loader = _make_array_loader(spark, folder, merged[0][0])
        ngram_packets = texts.mapInArrow(
            partial(_count_ngrams, vocab_loader, order, routes[order]), PACKET_SCHEMA
        )
        for n in range(order, 0, -1):
            shard_groups = deliver(ngram_packets, routes[n], n, _fields(n, order))
            ngram_packets = map_groups(
                shard_groups,
                partial(_store_ngrams, staging_uri, routes, n),
                PACKET_SCHEMA,
            )
        _run_job(ngram_packets)
        merged += [
            _merge_shards(spark, staging_uri, folder, n, routes[n].shards)
            for n in range(1, order + 1)
        ]

    files, ((num_tokens, *counts_of_counts), *order_stats) = zip(*merged)
    discounts = [_estimate_discounts(*stats[1:5]) for stats in order_stats]
    total, n1, n2, *n3_plus = order_stats[0]
    discount_mass = float(np.dot(discounts[0], [n1, n2, sum(n3_plus)]))
    model = NgramModel(
        folder,
        list(files),
        discounts,
        num_tokens,
        sum(counts_of_counts),
        total,
        discount_mass,
    )
    (model_dir / _METADATA_FILE).create_text(json.dumps(asdict(model)))
    return model


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each row.

    ``score`` is the model's log10 probability, with all out-of-vocabulary words mapped to a single
    unknown token. ``base_score`` is the log10 probability under a unigram baseline with add-0.1
    smoothing.

    A null or empty text is scored as just its end token, and long texts are not truncated.
    Identical texts get identical scores. A model trained on no rows scores every text as 0. Null
    IDs and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    loaders = [
        _make_array_loader(docs.sparkSession, model.folder, filenames)
        for filenames in model.files
    ]
    scores_df = map_texts(
        docs.select(doc_id(), text_or_empty()),
        lambda: partial(_score_texts, model, [loader() for loader in loaders]),
        "n_tokens bigint, n_known bigint, base_score double, score double",
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _run_job(df: DataFrame) -> None:
    with releasing_shuffles(df.sparkSession):
        df.write.format("noop").mode("append").save()


def _make_array_loader(
    spark: SparkSession, folder: str, filenames: list[str]
) -> Callable[[], HashArray]:
    """Return a loader that memory-maps an array in a task, from a shared mount or else SparkFiles."""
    if folder.startswith("file:"):
        return lambda: HashArray([f"{folder}/{name}" for name in filenames])
    for name in filenames:
        spark.sparkContext.addFile(f"{folder}/{name}")
    return lambda: HashArray([f"file:{SparkFiles.get(name)}" for name in filenames])


def _staging_path(drafts: str, array_id: int, shard_id: int) -> str:
    return f"{drafts}/{array_id}-{shard_id}"


def _fields(n: int, order: int) -> int:
    return 1 if n == order else _LOWER_ORDER_FIELDS


def _merge_shards(
    spark: SparkSession, drafts: str, folder: str, array_id: int, shards: int
) -> tuple[list[str], list[int]]:
    """Merge an array's staged shards into volume files.

    File names must be unique because files distributed through SparkFiles share one directory.

    Returns the file names and statistics for the array's first field: its sum, followed by the
    number of entries where it equals 1, 2, 3, 4 and 5+.
    """
    per_volume = SHARDS_PER_VOLUME
    unique_suffix = uuid.uuid4().hex
    filenames = [
        f"{array_id}-{i}-{unique_suffix}.npy"
        for i in range(compute_group_count(shards, per_volume))
    ]
    stat_columns = ["total", "n1", "n2", "n3", "n4", "more"]

    def write_volumes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for volume_id in (
            volume_id for batch in batches for volume_id in batch["id"].to_pylist()
        ):
            shard_ids = range(shards)[volume_id * per_volume :][:per_volume]
            segments = [
                Segment.open(_staging_path(drafts, array_id, shard_id))
                for shard_id in shard_ids
            ]
            write_segment(f"{folder}/{filenames[volume_id]}", segments)
            for segment in segments:
                counts = segment.rows[:, 0].astype(np.int64)[segment.codes]
                stats = [
                    counts.sum(),
                    *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
                ]
                yield pa.record_batch([[value] for value in stats], stat_columns)

    volumes_df = spark.range(0, len(filenames), numPartitions=len(filenames))
    stats_df = volumes_df.mapInArrow(
        write_volumes, ", ".join(f"{name} bigint" for name in stat_columns)
    )
    return filenames, list(stats_df.groupBy().sum().first())


def _estimate_discounts(*counts_of_counts: int) -> list[float]:
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    n = [0, *counts_of_counts]
    y = n[1] / (n[1] + 2 * n[2])
    discounts = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _count_words(
    route: ShardRouting, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = split_words(batch["text"])
        counts = np.append(
            np.bincount(words.codes, minlength=len(words.vocabulary)), len(batch)
        )
        hashes = np.append(words.vocabulary, _END_HASH)
        nonzero = counts > 0
        yield to_packets(
            NgramCounts(
                hashes[None, nonzero], downcast_unsigned(counts[None, nonzero])
            ),
            route,
        )


def _store_words(drafts: str, shards: int, packets: pa.Table) -> pa.Table:
    """Write each word's count and ID. Frequent words get small IDs, which compress well."""
    shard_id = packets["shard"][0].as_py()
    words = from_packets(packets, 1, 1)
    counts = words.fields[0].astype(np.int64)
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    segment = Segment.of(
        words.hashes(), np.stack([counts, _FIRST_WORD_ID + ranks * shards + shard_id])
    )
    write_segment(_staging_path(drafts, 0, shard_id), [segment])
    return packets[:0]


def _tokenize(
    vocabulary: HashArray, order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return concatenated token IDs (with start tokens), per-token corpus counts and text lengths."""
    words = split_words(texts)
    counts, ids = vocabulary.find(hash_ngrams([np.append(words.vocabulary, _END_HASH)]))
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.vocabulary))
    lengths = words.counts + 1
    starts = np.repeat(np.cumsum(lengths) - lengths, order - 1)
    return (
        np.insert(downcast_unsigned(ids)[codes], starts, _START_ID),
        counts[codes],
        lengths,
    )


def _count_ngrams(
    opener: Callable[[], HashArray],
    order: int,
    route: ShardRouting,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary = opener()
    for batch in iter_text_slices(batches):
        ngrams = np.stack(
            sliding_window_columns(
                _tokenize(vocabulary, order, batch["text"])[0], order
            )
        )
        ngrams = ngrams.compress(ngrams[-1] != _START_ID, axis=1)
        yield to_packets(
            NgramCounts(ngrams, np.ones((1, ngrams.shape[1]), np.uint8)), route
        )


def _store_ngrams(
    drafts: str, routes: list[ShardRouting], n: int, packets: pa.Table
) -> pa.Table:
    """Write one n-gram shard and return its contribution to the next lower order's counts."""
    ngrams = from_packets(packets, n, _fields(n, len(routes) - 1))
    segment = Segment.of(ngrams.hashes(), ngrams.fields)
    write_segment(_staging_path(drafts, n, packets["shard"][0].as_py()), [segment])
    if n == 1:
        return packets[:0]

    counts = ngrams.fields[0]
    fields = np.zeros((_LOWER_ORDER_FIELDS, 2, len(counts)), counts.dtype)
    fields[0, 0] = counts > 0
    fields[1:, 1] = counts, counts == 1, counts == 2, counts > 2
    suffixes = ngrams.grams[1:]
    prefixes = ngrams.grams[:-1]
    lower_order = NgramCounts(
        np.hstack([suffixes, prefixes]), fields.reshape(_LOWER_ORDER_FIELDS, -1)
    )
    return pa.table(to_packets(lower_order, routes[n - 1]))


def _score_texts(
    model: NgramModel, arrays: list[HashArray], texts: pa.Array
) -> list[np.ndarray]:
    vocabulary, *ngram_arrays = arrays
    ids, word_counts, lengths = _tokenize(vocabulary, model.order, texts)
    target_indices = np.flatnonzero(ids != _START_ID)
    probability = np.full(len(target_indices), 1 / (model.vocabulary + 1))
    total = model.unigram_total
    discount_mass = model.unigram_discounted
    for n, (array, discounts) in enumerate(zip(ngram_arrays, model.discounts), 1):
        fields = array.find(hash_ngrams(sliding_window_columns(ids, n)))
        count = fields[0, target_indices - (n - 1)]
        discounted_count = count - np.take([0.0, *discounts], count, mode="clip")
        np.divide(
            discounted_count + discount_mass * probability,
            total,
            out=probability,
            where=total > 0,
        )
        if n < model.order:
            total, *successor_counts = fields[1:].take(target_indices - n, axis=1)
            discount_mass = sum(map(np.multiply, model.discounts[n], successor_counts))

    smoothed_total = model.tokens + _UNIGRAM_SMOOTHING * (model.vocabulary + 1)
    base_scores = np.log10((word_counts + _UNIGRAM_SMOOTHING) / smoothed_total)
    token_metrics = (
        (word_counts > 0).astype(np.int64),
        base_scores,
        np.log10(probability),
    )
    return [
        lengths,
        *(
            np.add.reduceat(metric, np.cumsum(lengths) - lengths)
            for metric in token_metrics
        ),
    ]
