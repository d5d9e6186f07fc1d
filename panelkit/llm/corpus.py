"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Return a join key that identifies a document even if its id is null or duplicated.

    The key is never null and sorts by id, nulls last. Rows share a key only if both id and text
    match, and every operator produces the same result for such rows.
    """
    is_null_id = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(
        is_null_id, doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")
    ).alias("key")


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, which operators use to choose a group count."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def compute_group_count(total: int, group_size: int) -> int:
    """Return the number of groups needed: ``ceil(total / group_size)``, with a minimum of one."""
    return max(1, -(-total // group_size))
