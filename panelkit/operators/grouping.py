"""Repartitioning and aggregation sized by row count, for high-cardinality keys.

A report takes about 8 bytes in Parquet and 200 in memory. Spark sizes tasks by compressed bytes,
so a task receives more reports than it can group or sort without spilling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 2_000_000

# Up to this many partitions, Spark by default writes a shuffle without buffering rows in memory.
_UNBUFFERED_PARTITIONS = 200
_ROWS_PER_PROBE = 1_000


def partition_by(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated row count ``size``.

    Uses the session's default partition count if the data fits in a single wave of tasks.
    """
    num_partitions = min(ceil(size / ROWS_PER_TASK), _UNBUFFERED_PARTITIONS)
    num_partitions = max(num_partitions, ceil(size / MAX_ROWS_PER_TASK))
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def aggregate_within_partitions(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ``keys`` and apply ``agg_fn``, which must group by at least those keys.

    Intended for aggregations that barely reduce the row count. Spark's partial aggregation would
    build a hash table over each input split, which spills without shrinking the shuffle. Shuffling
    first bounds the task size instead. Only hot keys, which would fill a task on their own, are
    still partially aggregated before the shuffle.
    """
    estimated_rows, hot_key_hashes = _estimate_size_and_skew(df, keys)
    if not hot_key_hashes:
        return agg_fn(partition_by(df, keys, estimated_rows))
    is_hot = F.xxhash64(*keys).isin(*hot_key_hashes)
    non_skewed_agg = agg_fn(partition_by(df.filter(~is_hot), keys, estimated_rows))
    return non_skewed_agg.union(agg_fn(df.filter(is_hot)))


def _estimate_size_and_skew(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, list[int]]:
    """Estimate the row count and hot key hashes from a sample. Both affect only performance."""
    sample = df.select(*keys).sample(1 / _ROWS_PER_PROBE, seed=0)
    estimated_count = (F.count("*") * _ROWS_PER_PROBE).alias("size")
    key_counts = sample.groupBy(F.xxhash64(*keys).alias("key")).agg(estimated_count)
    hot_key = F.when(F.col("size") > ROWS_PER_TASK, F.col("key"))
    estimated_rows, hot_key_hashes = key_counts.agg(
        F.sum("size"), F.collect_list(hot_key)
    ).first()
    return estimated_rows or 0, hot_key_hashes
