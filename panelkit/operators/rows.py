"""Generic row-level DataFrame helpers, independent of the report schema."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.arrays import array_literal
from panelkit.storage.scratch import materialize

_REPEAT_BLOCK_SIZE = 10_000


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so later filters do not recompute it.

    Spark pushes a filter below a projection by inlining the expression. It cannot push one below
    the generator that produces its column, so the value is exploded from a single-element array.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Sort the rows and number them from 1 without moving them to a single partition.

    A checkpoint fixes the sorted range partitions. Each row number is then the row's offset in its
    partition plus the size of all preceding partitions, which needs only one count per partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    start_rows = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, start_rows)
    }
    offset_list = [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset = array_literal(offset_list, "bigint")[F.col("_range")]
    return sorted_df.select((F.col("_serial") + offset).alias(output_col), *df.columns)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str = "row_no"
) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 1.

    Each task applies the limit locally first, and the window processes at most ``n`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, in blocks that are rebalanced across tasks."""
    block_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_REPEAT_BLOCK_SIZE))
    blocks = df.withColumn("_start", F.explode(block_starts)).hint("rebalance")
    block_size = F.least(F.col(count_col) - F.col("_start"), F.lit(_REPEAT_BLOCK_SIZE))
    repeated = blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), block_size)))
    return repeated.drop(count_col, "_start", "_copy")
