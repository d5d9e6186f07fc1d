"""Skew-aware joins of an aggregate back to a much larger table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.storage.scratch import (
    get_broadcast_threshold,
    estimate_size_bytes,
    materialize_with_size,
)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    stored: bool = False,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` with an inner, left, semi or anti join, handling skewed keys.

    The lookup must have one row per join key, and the key types must match on both sides. It is
    materialized unless ``stored`` says it already is, and broadcast if its size is within the
    session's threshold. Otherwise only its rows for hot keys (see `find_hot_keys`) are broadcast,
    and the remaining keys use a sort-merge join. Adaptive query execution is not required. Passing
    known hot key hashes as ``hot`` saves a scan of ``df``.
    """
    on = list(on)
    if stored:
        size_bytes = lookup.agg(estimate_size_bytes(lookup)).first()[0]
    else:
        lookup, size_bytes = materialize_with_size(lookup)
    if size_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup), on, how)
    hot = find_hot_keys(df, on) if hot is None else hot
    if not hot:
        return df.join(lookup.hint("merge"), on, how)
    is_hot = F.xxhash64(*on).isin(*hot)
    non_skewed_joined = df.filter(~is_hot).join(lookup.hint("merge"), on, how)
    return non_skewed_joined.union(
        df.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), on, how)
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> list[int]:
    """Return the hashes of keys that exceed one shuffle partition's share of the rows.

    There are always fewer such keys than shuffle partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_size = F.sum(F.lit(1) if weight is None else weight).alias("size")
    key_sizes = df.groupBy(F.xxhash64(*keys).alias("key")).agg(key_size)
    # Both references to key_sizes reuse the same shuffle.
    hot_keys = key_sizes.filter(
        F.col("size") > key_sizes.agg(F.sum("size") / num_partitions).scalar()
    )
    return [row.key for row in hot_keys.collect()]
