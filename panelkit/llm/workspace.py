"""Temporary tables in the shared checkpoint directory, deleted once they are no longer needed."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelkit.storage.filesystem import HadoopPath
from panelkit.storage.scratch import materialize, get_checkpoint_dir

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BYTES_PER_FILE = 32 << 20
_UNLIMITED = 2**31 - 1


def max_file_count(rows: DataFrame) -> int:
    """Return the file limit for derived tables: one per core or per 32 MB, whichever is greater.

    Writing one file per shuffle partition would create too many small files in shared storage.
    """
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(max(cores, size_bytes // _BYTES_PER_FILE), _UNLIMITED)


@contextmanager
def workspace(spark: SparkSession, files: int | None = None) -> Iterator[Store]:
    """Yield a function that truncates a DataFrame's lineage by writing it out and reading it back.

    The tables survive executor loss but are deleted on exit, so checkpoint any result you return.
    """
    with HadoopPath(spark, get_checkpoint_dir(spark)).working_folder(
        "panelkit-work"
    ) as folder:
        yield partial(_materialize_to_parquet, folder, files)


def run_materialized_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each output, and checkpoint the final result.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    with ExitStack() as stack:
        for step in steps:
            with stack.pop_all():
                store = stack.enter_context(workspace(rows.sparkSession))
                rows = store(step(rows))
        return materialize(rows)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _materialize_to_parquet(
    folder: HadoopPath, files: int | None, rows: DataFrame
) -> DataFrame:
    path = str(folder / uuid.uuid4().hex)
    with releasing_shuffles(rows.sparkSession):
        (rows.coalesce(files) if files else rows).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
