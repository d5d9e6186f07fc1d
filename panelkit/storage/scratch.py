"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelkit.storage.filesystem import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_BYTES_PER_FIELD = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = str(
            HadoopPath(spark, tempfile.gettempdir()).make_temporary_folder("panelkit")
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    return str(
        HadoopPath(spark, get_checkpoint_dir(spark)).make_temporary_folder(
            f"panelkit-{label}"
        )
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that is read several times or must not change between reads.

    The checkpoint files are deleted on application exit, unless Spark cleans them up earlier.
    """
    get_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    checkpoint_file = rows._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if checkpoint_file.isDefined():
        HadoopPath(rows.sparkSession, checkpoint_file.get()).remove_at_exit()
    return rows


def materialize_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table. Use instead of `materialize` in loops.

    A checkpoint inherits its plan's size estimate, which every join multiplies until the number is
    too large for the planner to handle. Reading back from Parquet resets it to the actual size.
    """
    path = f"{create_temp_dir(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join to a much larger table with a possibly skewed join key.

    The planner estimates an aggregate to be about as large as its input, and would shuffle the
    large table before runtime statistics are available. The aggregate is therefore materialized and
    measured first, and broadcast only if it fits the session's broadcast threshold. Otherwise a
    sort-merge join shuffles both sides, which lets adaptive query execution split skewed partitions.
    """
    rows, size_bytes = materialize_with_size(rows)
    return (
        F.broadcast(rows)
        if size_bytes <= get_broadcast_threshold(rows.sparkSession)
        else rows.hint("merge")
    )


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and compute its `estimate_size_bytes` in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, estimate_size_bytes(rows).alias("size"))),
        observation.get["size"],
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the DataFrame's broadcast size in bytes."""
    string_cols = [
        F.col(name).cast("string")
        for name, dtype in rows.dtypes
        if _is_variable_width(dtype)
    ]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + _BYTES_PER_FIELD * len(
        rows.columns
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _is_variable_width(dtype: str) -> bool:
    return dtype.startswith(("string", "binary", "array", "map", "struct"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
