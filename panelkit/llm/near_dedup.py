"""Near-duplicate detection with bottom-k sketches (Broder, 1997).

1. Hash each document's shingles with a single hash function; the k smallest hashes are its sketch.
   Documents with identical shingle sets are collapsed into one node.
2. Build an inverted index of sketch values and apply prefix filtering. Similar sketches share many
   values, and therefore one of their rarest, so a document is indexed only under those. This keeps
   it out of the long posting lists of boilerplate. Posting lists that start with the same document
   are merged into one *cell*.
3. Within a cell, estimate similarity from the k smallest values in the union of two sketches, then
   verify candidate pairs on their full shingle sets. Documents that are already connected are not
   compared, so a group of n near-duplicates takes about n comparisons and produces n - 1 edges.
4. Split cells that are too large for one task into *tiles*, replicating the cell's most
   representative document to each. Only documents left outside the cell's largest component are
   then compared across tiles, and only if their component shares enough shingles with the rest.

Posting lists are never truncated and there are no false positives. The estimate is the only
probabilistic step: it misses a pair exactly at the similarity threshold less than once in ten
million times, and more similar pairs far less often.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from panelkit.llm.batches import (
    hash_columns,
    map_groups,
    map_texts,
    run_starts,
    sliding_window_columns,
    split_words,
)
from panelkit.llm.corpus import compute_group_count, row_key, row_struct, text_or_empty
from panelkit.llm.workspace import Store, max_file_count, workspace
from panelkit.operators.components import connected_components
from panelkit.operators.lookups import find_hot_keys, join_lookup
from panelkit.storage.scratch import prepare_lookup, materialize

_STANDARD_ERRORS = 5.7
_BITMAP_WORDS = 1 << 20
_COMPONENT_KEY = ["cell", "component"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if their Jaccard similarity is at least ``percent``.

    ``tile_shingles`` limits how much data a task holds at a time and does not affect the result.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 96
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.min_estimate <= 0:
            raise ValueError(
                "the sketches are too small to tell such a similarity from none"
            )

    @property
    def min_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be verified."""
        threshold = self.percent / 100
        return threshold - _STANDARD_ERRORS * math.sqrt(
            threshold * (1 - threshold) / self.sketch_size
        )


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle
    forms one shingle, and long texts are not truncated. Each connected component is labelled with
    its smallest id, and that document is kept. A pair exactly at the threshold is a match.

    Null, empty and blank texts have no shingles and match nothing. Rows are evaluated individually
    regardless of their ids, and duplicate rows get the same result. A row with a null id is matched
    like any other, but is kept only if its component has no non-null id, in which case
    ``component_id`` is null too. Other columns are ignored, and empty input gives empty output.
    """
    doc_id = F.col("key.doc_id")
    component_id = F.col("first.doc_id")
    return _find_components(docs, likeness).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row per component: the one with the smallest id.

    Retained rows are not shuffled unless they have exact duplicates or the set of keys to drop is
    too large to broadcast.
    """
    key_counts = _find_components(docs, likeness).groupBy("key", "first").count()
    is_canonical = F.col("key") == F.col("first")
    row_count = F.col("count")
    duplicates = materialize(
        key_counts.filter(~is_canonical | (row_count > 1)).coalesce(
            max_file_count(docs)
        )
    )
    rows = docs.select(row_key(), row_struct())
    hot_keys = find_hot_keys(duplicates, ["key"], row_count)
    deduped = join_lookup(
        rows, duplicates.select("key"), ["key"], "left_anti", stored=True, hot=hot_keys
    )
    repeated_keys = duplicates.filter(is_canonical).select("key")
    if not repeated_keys.isEmpty():
        row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        repeated_rows = join_lookup(
            rows, repeated_keys, ["key"], "left_semi", stored=True, hot=hot_keys
        )
        deduped = deduped.union(
            repeated_rows.withColumn("copy", row_num)
            .filter(F.col("copy") == 1)
            .drop("copy")
        )
    return deduped.select("row.*")


def _find_components(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the smallest key in its component (``first``)."""
    texts = docs.select(row_key(), text_or_empty())
    max_files = max_file_count(docs)
    with workspace(docs.sparkSession, max_files) as store:
        sketch_schema = "n_shingles bigint, digest binary, sketch array<bigint>"
        sketches = store(
            map_texts(
                texts, lambda: partial(_compute_sketches, likeness), sketch_schema
            )
        )
        by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy(
            "digest", "n_shingles"
        )
        nodes = by_digest.agg(
            F.min("key").alias("key"), F.first("sketch").alias("sketch")
        )
        nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()))

        members = _cell_members(nodes, likeness, store)
        candidates = store(
            nodes.select("key", "node").join(members, "node", "left_semi")
        )
        shingle_sets = store(_load_shingle_sets(texts, candidates, likeness))
        edges = store(
            _verify_candidates(_assign_initial_tiles(members), shingle_sets, likeness)
        )
        labels = connected_components(edges, store=store)
        tiled = store(
            _with_component_labels(members.filter(F.col("tiles") > 1), labels)
        )
        if not tiled.isEmpty():
            shingle_sets = store(_prefilter_by_bitmap(shingle_sets, tiled, "node"))
            outliers = _filter_by_shared_shingles(
                _find_outliers(tiled, store), tiled, shingle_sets, likeness, store
            )
            cross_edges = store(
                _verify_candidates(
                    _assign_cross_tiles(outliers, members, likeness, store),
                    shingle_sets,
                    likeness,
                )
            )
            if not cross_edges.isEmpty():
                labels = connected_components(edges.union(cross_edges), store=store)

        labelled = store(
            _with_component_labels(nodes.select("node", "digest", "key"), labels)
        )
        canonical_keys = store(
            labelled.groupBy("component").agg(F.min("key").alias("first"))
        )
        labelled = store(
            join_lookup(labelled, canonical_keys, ["component"], stored=True)[
                "digest", "first"
            ]
        )
        result = join_lookup(
            sketches.drop("sketch"), labelled, ["digest"], "left", stored=True
        )
        result = result.select(
            "key", "n_shingles", F.nvl("first", "key").alias("first")
        )
        return materialize(result.coalesce(max_files))


def _cell_members(
    nodes: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Assign nodes to cells using prefix filtering.

    Returns ``cell``, ``node`` and ``weight``, plus the cell's number of ``tiles`` and its most
    representative node (``centre``).
    """
    postings = nodes.select("node", F.explode("sketch").alias("value"))
    posting_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("node").alias("head")
    )
    posting_stats = store(posting_stats.filter(F.col("length") > 1))
    hot_keys = find_hot_keys(posting_stats, ["value"], F.col("length"))
    node_stats = (
        join_lookup(postings, posting_stats, ["value"], stored=True, hot=hot_keys)
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "head")))["head"].alias(
                "heads"
            ),
            F.sum("length").alias("typicality"),
        )
    )

    # A pair that passes the estimate shares at least min_overlap values, so the min_overlap - 1
    # most frequent values can be skipped.
    min_overlap = F.ceil(
        likeness.min_estimate * F.least("n_shingles", F.lit(likeness.sketch_size))
    )
    prefix = F.slice(
        "heads", 1, F.greatest(F.array_size("heads") - min_overlap + 1, F.lit(0))
    )
    weight = (F.col("n_shingles") + 4 * likeness.sketch_size).alias("weight")
    members = store(
        node_stats.join(nodes.select("node", "n_shingles"), "node").select(
            F.explode(F.array_distinct(prefix)).alias("cell"),
            "node",
            weight,
            "typicality",
        )
    )
    cells = members.groupBy("cell").agg(
        F.count("*").alias("size"),
        _required_tile_count(likeness).alias("tiles"),
        F.max(F.struct("typicality", "node"))["node"].alias("centre"),
    )
    cells = store(cells.filter(F.col("size") > 1).drop("size"))
    return store(join_lookup(members.drop("typicality"), cells, ["cell"], stored=True))


def _load_shingle_sets(
    texts: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(_shingle_sets(texts, likeness.shingle_words), pa.list_(pa.int64()))
        ]

    node_texts = (
        _prefilter_by_bitmap(texts, nodes, "key")
        .join(prepare_lookup(nodes), "key")
        .dropDuplicates(["key"])
    )
    return map_texts(
        node_texts.drop("key"), lambda: compute_shingles, "shingles array<bigint>"
    )


def _prefilter_by_bitmap(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in ``lookup``, using a broadcast bitmap of bounded size.

    The result can include false positives.
    """
    word = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BITMAP_WORDS)).alias("word")
    bit = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = lookup.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    joined = rows.select("*", word).join(F.broadcast(bitmap), "word")
    return joined.filter(bit.bitwiseAND(F.col("bits")) != 0).select(rows.columns)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    tiles = F.when(F.col("node") == F.col("centre"), _index_range("tiles"))
    assignments = members.withColumn(
        "part", F.explode(tiles.otherwise(F.array(_hash_bucket("tiles"))))
    )
    return assignments.select(
        "cell", "part", "node", "weight", F.lit(True).alias("seeking")
    )


def _assign_cross_tiles(
    outliers: DataFrame, members: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Build a grid of tiles per cell that pairs every outlier with every member exactly once."""
    grid_heights = store(
        outliers.groupBy("cell").agg(_required_tile_count(likeness).alias("height"))
    )
    probes = join_lookup(outliers, grid_heights, ["cell"], stored=True).select(
        "*",
        _hash_bucket("height").alias("y"),
        F.explode(_index_range("tiles")).alias("x"),
    )
    targets = join_lookup(members, grid_heights, ["cell"], stored=True).select(
        "*",
        _hash_bucket("tiles").alias("x"),
        F.explode(_index_range("height")).alias("y"),
    )
    columns = (
        "cell",
        (F.col("y") * F.col("tiles") + F.col("x")).alias("part"),
        "node",
        "weight",
    )
    probes = probes.select(*columns, F.lit(True).alias("seeking"))
    return probes.union(targets.select(*columns, F.lit(False)))


def _find_outliers(tiled: DataFrame, store: Store) -> DataFrame:
    """Return the members of tiled cells that are outside their cell's largest component."""
    sizes = tiled.groupBy(_COMPONENT_KEY).count().groupBy("cell")
    largest = sizes.agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    return store(
        join_lookup(tiled, store(largest), _COMPONENT_KEY, "left_anti", stored=True)
    )


def _filter_by_shared_shingles(
    outliers: DataFrame,
    tiled: DataFrame,
    shingle_sets: DataFrame,
    likeness: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Drop outliers whose component shares too few shingles with the rest of its cell to match."""
    cells = store(outliers.select("cell").distinct())
    shingles = join_lookup(tiled, cells, ["cell"], stored=True).join(
        shingle_sets, "node"
    )
    shingles = store(
        shingles.select(
            *_COMPONENT_KEY, F.explode("shingles").alias("shingle")
        ).distinct()
    )
    counts = shingles.groupBy("cell", "shingle")
    counts = counts.agg(
        F.min("component").alias("component"), F.count("*").alias("holders")
    )
    exclusive = counts.filter(F.col("holders") == 1).select(
        *_COMPONENT_KEY, F.lit(-1).alias("sign")
    )
    deltas = exclusive.union(shingles.select(*_COMPONENT_KEY, F.lit(1)))
    shared_counts = store(
        deltas.groupBy(_COMPONENT_KEY).agg(F.sum("sign").alias("shared"))
    )

    with_sizes = outliers.join(
        shingle_sets.select("node", F.array_size("shingles").alias("size")), "node"
    )
    can_match = 100 * F.col("shared") >= likeness.percent * F.col("size")
    return store(
        join_lookup(with_sizes, shared_counts, _COMPONENT_KEY, stored=True)
        .filter(can_match)
        .select(outliers.columns)
    )


def _verify_candidates(
    assignments: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges that span the matches within each tile. Small tiles share a Spark group."""
    num_buckets = compute_group_count(
        assignments.agg(F.sum("weight")).first()[0] or 0, likeness.tile_shingles
    )
    bucket = F.pmod(F.xxhash64("cell", "part"), F.lit(num_buckets))
    tiles = (
        assignments.join(shingle_sets, "node")
        .withColumn("bundle", bucket)
        .groupBy("bundle")
    )
    return map_groups(tiles, partial(_find_tile_edges, likeness), "a bigint, b bigint")


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn(
        "component", F.nvl("component", "node")
    )


def _required_tile_count(likeness: SimilarityConfig) -> Column:
    return F.ceil(F.sum("weight") / likeness.tile_shingles)


def _hash_bucket(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), count_col)


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts)
    hashes = words.hashes
    shingles = hash_columns(sliding_window_columns(hashes, width))
    shingle_sets = []
    for start, end in pairwise([0, *np.cumsum(words.counts).tolist()]):
        if 0 < end - start < width:
            doc_shingles = hash_columns(hashes[start:end, None])
        else:
            doc_shingles = shingles[start : max(start, end - width + 1)]
        doc_shingles = np.sort(doc_shingles.view(np.int64))
        shingle_sets.append(doc_shingles[run_starts(doc_shingles)])
    return shingle_sets


def _compute_sketches(likeness: SimilarityConfig, texts: pa.Array) -> list:
    shingle_sets = _shingle_sets(texts, likeness.shingle_words)
    return [
        [len(shingles) for shingles in shingle_sets],
        [xxh3_128_digest(shingles) for shingles in shingle_sets],
        [shingles[: likeness.sketch_size] for shingles in shingle_sets],
    ]


def _find_tile_edges(likeness: SimilarityConfig, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in ("cell", "part", "node")])
    nodes, is_probe, shingle_sets = (
        rows[name].to_numpy() for name in ("node", "seeking", "shingles")
    )
    tile_starts = np.union1d(
        run_starts(rows["cell"].to_numpy()), run_starts(rows["part"].to_numpy())
    )
    edges = [
        (nodes[start + a], nodes[start + b])
        for start, end in pairwise([*tile_starts, len(rows)])
        for a, b in _iter_spanning_edges(
            shingle_sets[start:end], is_probe[start:end], likeness
        )
    ]
    return pa.table([*np.array(edges, np.int64).reshape(-1, 2).T], ["a", "b"])


def _iter_spanning_edges(
    shingle_sets: np.ndarray, is_probe: np.ndarray, likeness: SimilarityConfig
):
    """Yield edges from each probe set to its matches, skipping pairs that are already connected."""
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    sketches = np.zeros((len(shingle_sets), likeness.sketch_size), np.int64)
    for sketch, shingles in zip(sketches, shingle_sets):
        sketch[: len(shingles)] = shingles[: len(sketch)]

    component = np.arange(len(shingle_sets))
    pending = np.ones(len(shingle_sets), bool)
    for probe in np.flatnonzero(is_probe):
        pending[probe] = False
        smaller = np.minimum(sizes, sizes[probe])
        larger = np.maximum(sizes, sizes[probe])
        can_match = 100 * smaller >= likeness.percent * larger
        candidates = np.flatnonzero(
            pending & can_match & (component != component[probe])
        )
        if len(candidates):
            estimates = estimate_jaccard(
                shingle_sets[probe], sketches[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= likeness.min_estimate]
        if len(candidates):
            is_shared = _search_sorted(
                shingle_sets[probe], np.concatenate(shingle_sets[candidates])
            )[1]
            candidate_sizes = sizes[candidates]
            overlap = np.add.reduceat(
                is_shared, np.cumsum(candidate_sizes) - candidate_sizes, dtype=np.int64
            )
            matches = candidates[
                100 * overlap
                >= likeness.percent * (sizes[probe] + candidate_sizes - overlap)
            ]
            matched_components, first_idx = np.unique(
                component[matches], return_index=True
            )
            yield from ((probe, target) for target in matches[first_idx])
            component[np.isin(component, matched_components)] = component[probe]


def estimate_jaccard(
    probe: np.ndarray, sketches: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity between ``probe`` and each sketch.

    The estimate is the fraction of the k smallest values in their union that appear in both.
    ``probe`` must be sorted. Each sketch is a row of k values; any beyond its set's size are padding.
    """
    k = sketches.shape[1]
    rank_in_probe, is_shared = _search_sorted(probe[:k], sketches)
    is_shared &= np.arange(k) < sizes[:, None]
    shared_cumsum = np.cumsum(is_shared, axis=1)
    rank_in_union = np.arange(k) + rank_in_probe - (shared_cumsum - is_shared)
    union_size = np.minimum(
        len(probe[:k]) + np.minimum(sizes, k) - shared_cumsum[:, -1], k
    )
    return (is_shared & (rank_in_union < k)).sum(axis=1) / union_size


def _search_sorted(
    sorted_set: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in ``sorted_set`` and whether it is present."""
    indices = np.searchsorted(sorted_set, values)
    return indices, sorted_set.take(indices, mode="clip") == values
