"""Detect benchmark contamination in documents with SimHash, using DataFrame operations.

1. Split benchmark items and documents into sliding word windows and compute each window's SimHash.
   An item's windows are short enough that every passage meeting the similarity threshold contains
   one verbatim, so a document window is needed only if its leading shingle matches that of an
   item window.
2. Index the item fingerprints by bit blocks. Two fingerprints within the Hamming radius differ by
   at most ``radius // blocks`` bits in some block. The index includes all such variants of each
   block, so an equi-join finds every such pair.
3. Use each candidate match to align the item with the document. Score every nearby passage of the
   item's length by the weighted Jaccard similarity between its shingles and the item's.

Corpus windows are never shuffled: they are generated, probed and discarded in a single stage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.arrays import array_literal
from panelkit.llm.corpus import row_key, row_struct, text_or_empty
from panelkit.llm.workspace import max_file_count
from panelkit.operators.rows import with_global_row_number, with_pushdown_barrier
from panelkit.storage.scratch import prepare_lookup, materialize

SHINGLE_WORDS = 5

# Window sizes in words. Each item uses the largest size that guarantees an exact window match under
# the allowed edits. Sizes are odd so that the per-bit majority vote cannot tie.
_WINDOW_SIZES = (SHINGLE_WORDS, 7, 9, 15, 23, 31)
_MAX_WINDOW_SIZE = max(_WINDOW_SIZES)
_EPSILON = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Similarity thresholds and index settings for matching passages to benchmark items.

    ``radius`` is the maximum Hamming distance between 64-bit fingerprints. For benchmarks with many
    thousands of items, use fewer, wider ``blocks`` to limit false positives, e.g. 3 blocks for a
    radius of 5. At most ``index_rows`` rows (about 60 bytes each) are broadcast at a time; a larger
    index is split into chunks, each requiring its own scan.
    """

    min_similarity: float = 0.75
    radius: int = 7
    blocks: int = 4
    index_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if not 2 <= self.blocks <= 64 or self.radius < 0:
            raise ValueError("there must be 2 to 64 blocks and a radius of 0 or more")

    def block_keys(self, fingerprint: Column) -> list[Column]:
        """Return one join key per block, combining the block's bits with its index."""
        keys = []
        for block_index, (low, high) in enumerate(self._bit_ranges()):
            bits = F.shiftrightunsigned(fingerprint, low).bitwiseAND(
                (1 << high - low) - 1
            )
            keys.append(F.shiftleft(bits, self._number_bits()).bitwiseOR(block_index))
        return keys

    def variations(self) -> list[list[int]]:
        """Return, for each block key, all XOR masks that flip up to ``radius // blocks`` bits."""
        return [
            [
                sum(1 << bit for bit in bits) << self._number_bits()
                for num_flips in range(self.radius // self.blocks + 1)
                for bits in combinations(range(high - low), num_flips)
            ]
            for low, high in self._bit_ranges()
        ]

    def _bit_ranges(self) -> list[tuple[int, int]]:
        return list(pairwise(64 * i // self.blocks for i in range(self.blocks + 1)))

    def _number_bits(self) -> int:
        return (self.blocks - 1).bit_length()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the best ``similarity`` for every row.

    ``benchmark`` must have ``item_id`` and ``text``. Words are lowercased runs of letters and
    digits, and shingles are weighted by frequency. Every passage that meets the similarity
    threshold is found, edited or not, at any position in a text of any length.
    The threshold is inclusive. Clean rows have empty ``item_ids`` and a similarity of 0.

    Null and empty texts are clean. Items with fewer than five words have no shingles and never
    match. A null item id is reported as null, and a duplicate item is reported once. Null ids and
    duplicate rows pass through, and other columns are ignored. An empty corpus yields an empty
    result, and an empty benchmark leaves all rows clean.
    """
    matches = _find_matches(docs, benchmark, config).groupBy("key")
    matches = matches.agg(
        F.sort_array(F.collect_set(F.struct("item_id")))["item_id"].alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    matches = prepare_lookup(matches.coalesce(max_file_count(docs)))
    return (
        docs.select(row_key())
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            F.col("similarity").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    contaminated_keys = prepare_lookup(
        _find_matches(docs, benchmark, config).select("key")
    )
    return (
        docs.select(row_key(), row_struct())
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def with_simhash(df: DataFrame) -> DataFrame:
    """Replace ``window``, an odd-length array of up to 31 hashes, with its SimHash ``fingerprint``.

    Each fingerprint bit is the majority vote of that bit across the hashes. All 64 positions are
    counted in parallel with bitwise full adders: three 64-bit values of equal weight reduce to a
    sum of that weight and a carry of twice the weight. The single carry that reaches weight 16 is
    the majority of 31. Shorter windows are padded with equally many all-zero and all-one values.
    """
    passthrough_cols = [name for name in df.columns if name != "window"]
    aliases = (f"vote{i}" for i in count())
    votes = [next(aliases) for _ in range(_MAX_WINDOW_SIZE)]
    vote_exprs = (
        f"coalesce(get(window, {i}), {-(i % 2)}L) AS {name}"
        for i, name in enumerate(votes)
    )
    df = df.selectExpr(*passthrough_cols, *vote_exprs)
    while len(votes) > 1:
        carries: list[str] = []
        while len(votes) > 1:
            remainder = len(votes) % 3
            addends, votes = votes[remainder:], votes[:remainder]
            projection = [*passthrough_cols, *votes, *carries]
            for a, b, c in zip(addends[::3], addends[1::3], addends[2::3]):
                votes.append(next(aliases))
                carries.append(next(aliases))
                projection.append(f"{a} ^ {b} ^ {c} AS {votes[-1]}")
                projection.append(f"({a} & {b}) | (({a} ^ {b}) & {c}) AS {carries[-1]}")
            df = df.selectExpr(*projection)
        votes = carries
    return df.select(*passthrough_cols, F.col(votes[0]).alias("fingerprint"))


def join_within_hamming_radius(
    probes: DataFrame, targets: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each probe's ``fingerprint`` to every ``target`` within the Hamming radius.

    A pair may appear more than once. The caller must limit the size of ``targets``, because its
    index is broadcast.
    """

    def expand_key(key: Column, masks: list[int]) -> Column:
        return F.transform(
            array_literal(masks, "bigint"), lambda mask: key.bitwiseXOR(mask)
        )

    key_variants = map(
        expand_key, config.block_keys(F.col("target")), config.variations()
    )
    index = targets.withColumn("block", F.explode(F.concat(*key_variants)))
    probe_key = F.explode(F.array(*config.block_keys(F.col("fingerprint"))))
    pairs = (
        probes.withColumn("block", probe_key)
        .join(F.broadcast(index), "block")
        .drop("block")
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("target")))
    return pairs.filter(distance <= config.radius)


def document_windows(docs: DataFrame, leading_shingles: DataFrame) -> DataFrame:
    """Return each window's ``start`` and ``fingerprint`` with its document's ``key`` and ``words``.

    For each ``opening`` hash and ``size`` in ``leading_shingles``, a window of that size starts
    wherever the shingle occurs. The caller must keep ``leading_shingles`` small enough to broadcast.
    """
    last_start = F.array_size("words") - SHINGLE_WORDS
    windows = (
        docs.select(row_key(), _word_hashes())
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("opening", _leading_shingle_hash())
        .join(F.broadcast(leading_shingles), "opening")
        .filter(F.col("start") + F.col("size") <= F.array_size("words"))
    )
    return with_simhash(windows.select("key", "words", "start", "opening", _window()))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``key``, ``item_id`` and ``similarity`` for each passage that meets the threshold."""
    items = benchmark.select("item_id", _word_hashes()).filter(
        F.array_size("words") >= SHINGLE_WORDS
    )
    items = items.groupBy("words").agg(F.collect_set(F.struct("item_id")).alias("ids"))
    items = items.withColumn("item", F.xxhash64("words"))
    items = materialize(items.coalesce(max_file_count(benchmark)))
    targets = with_global_row_number(
        _item_windows(items, config), ["size", "item", "offset"]
    )
    chunk_size = max(1, config.index_rows // sum(map(len, config.variations())))

    starts = range(1, max(targets.count(), 1) + 1, chunk_size)
    chunks = (
        targets.filter(targets.row_no.between(start, start + chunk_size - 1))
        for start in starts
    )
    return reduce(
        DataFrame.union,
        (_scan_documents(docs, items, chunk, config) for chunk in chunks),
    )


def _scan_documents(
    docs: DataFrame, items: DataFrame, targets: DataFrame, config: MatchConfig
) -> DataFrame:
    """Scan the documents once for matches against a bounded chunk of item windows."""
    windows = document_windows(docs, targets.select("opening", "size").distinct())
    target_windows = targets.drop("row_no", "size").withColumnRenamed(
        "opening", "item_opening"
    )
    # Adjacent item windows also fall within the radius; filter them out to avoid redundant work.
    candidates = join_within_hamming_radius(windows, target_windows, config).filter(
        "opening = item_opening"
    )
    item_start = F.col("start") - F.col("offset")
    length = F.col("length")
    context_start = F.greatest(item_start - length, F.lit(0))
    context = F.slice(
        "words", context_start + 1, item_start + 2 * length - context_start
    ).alias("nearby")
    chunk_items = prepare_lookup(
        items.join(targets, "item", "left_semi").coalesce(max_file_count(items))
    )
    pairs = candidates.select(
        "key", "item", context, (item_start - context_start).alias("begin")
    ).join(chunk_items, "item")

    def has_enough_overlap(column: str) -> Column:
        num_missing = F.array_size(F.array_except("words", column))
        return num_missing <= (1 - config.min_similarity) * F.array_size("words")

    # Each missing word implies a missing shingle, so false positives can be pruned before the
    # shuffle. Deduplicate to verify each remaining position once, however many windows matched.
    pairs = pairs.filter(has_enough_overlap("nearby")).distinct()
    pairs = _with_passages(
        _as_shingles(pairs.withColumn("shingles", F.col("words")), "shingles")
    )
    pairs = _as_shingles(pairs.filter(has_enough_overlap("passage")), "passage")
    overlap = F.array_size(F.array_intersect("shingles", "passage"))
    similarity = overlap / (
        F.array_size("shingles") + F.array_size("passage") - overlap
    )
    scored = with_pushdown_barrier(pairs, "similarity", similarity)
    matches = scored.filter(F.col("similarity") >= config.min_similarity)
    return materialize(
        matches.select("key", F.inline("ids"), "similarity").coalesce(
            max_file_count(docs)
        )
    )


def _with_passages(pairs: DataFrame) -> DataFrame:
    """Explode ``nearby`` into every ``passage`` that starts within one item length of ``begin``."""
    item_start = F.col("begin")
    start = F.col("start")
    length = F.array_size("words")
    starts = F.sequence(F.greatest(item_start, F.lit(1)) - length, item_start + length)
    clamped_start = F.greatest(start, F.lit(0))
    passage = F.slice("nearby", clamped_start + 1, start + length - clamped_start)
    return pairs.withColumn("start", F.explode(starts)).withColumn("passage", passage)


def _item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    length = F.array_size("words")
    items = items.withColumn("intact", _min_exact_match_words(config.min_similarity))
    valid_sizes = (F.when(F.col("intact") >= size, size) for size in _WINDOW_SIZES)
    sized = items.withColumns(
        {"length": length, "size": F.greatest(F.lit(_WINDOW_SIZES[0]), *valid_sizes)}
    )
    windows = sized.withColumn(
        "start", F.explode(F.sequence(F.lit(0), length - F.col("size")))
    )
    hashed = with_simhash(
        windows.select(
            "item", "length", "size", "start", _leading_shingle_hash(), _window()
        )
    )
    return hashed.withColumnsRenamed({"start": "offset", "fingerprint": "target"})


def _min_exact_match_words(min_similarity: float) -> Column:
    """Return how many consecutive item ``words`` any matching passage must contain verbatim.

    The threshold limits the number of unmatched shingles in a passage. Each break between two
    verbatim spans adds one for every n below the shingle size at which the item has no duplicate
    n-gram. This bounds the number of spans, and the longest span contains at least the average
    number of shared shingles per span.
    """
    ngram_arrays = (_ngram_hashes("words", n) for n in range(1, SHINGLE_WORDS))
    break_cost = sum(
        (F.array_distinct(ngrams) == ngrams).cast("int") for ngrams in ngram_arrays
    )
    num_shingles = F.array_size("words") - (SHINGLE_WORDS - 1)
    max_unmatched = num_shingles * (1 - min_similarity) / (1 + min_similarity)
    max_breaks = F.coalesce(
        F.floor(F.try_divide(max_unmatched, break_cost) + _EPSILON), num_shingles
    )
    min_shared = min_similarity * (num_shingles + max_breaks * break_cost)
    return F.ceil(min_shared / (max_breaks + 1) - _EPSILON) + (SHINGLE_WORDS - 1)


def _word_hashes() -> Column:
    words = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _window() -> Column:
    return F.slice("words", F.col("start") + 1, "size").alias("window")


def _leading_shingle_hash() -> Column:
    words = (F.col("words")[F.col("start") + i] for i in range(SHINGLE_WORDS))
    return F.xxhash64(*words).alias("opening")


def _ngram_hashes(column: str, n: int) -> Column:
    """Return the hash of every word n-gram in ``column``."""
    num_ngrams = F.greatest(F.array_size(column) - (n - 1), F.lit(0))
    return F.transform(
        F.slice(column, 1, num_ngrams),
        lambda _, i: F.xxhash64(F.slice(column, i + 1, n)),
    )


def _as_shingles(df: DataFrame, column: str) -> DataFrame:
    """Replace the words in ``column`` with shingles, each hashed with its occurrence number.

    This gives set operations multiset semantics: intersection size is the sum of the minimum
    counts, and union size is the sum of the maximum counts.
    """

    def hash_occurrence(shingle: Column, i: Column) -> Column:
        is_duplicate = F.get(column, i - 1) == shingle
        return F.xxhash64(
            shingle,
            F.when(is_duplicate, i - F.array_position(column, shingle)).otherwise(-1),
        )

    df = df.withColumn(column, F.sort_array(_ngram_hashes(column, SHINGLE_WORDS)))
    return df.withColumn(column, F.transform(column, hash_occurrence))
