"""Helpers for safely overwriting output directories."""

from fnmatch import fnmatchcase
from itertools import permutations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from panelkit.sources.dialect import LINE_BREAK_MARKERS
from panelkit.storage.filesystem import HadoopPath

_SPARK_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")
_MARKER_FILE_PREFIXES = tuple(
    prefix + marker for marker in LINE_BREAK_MARKERS.values() for prefix in ("", ".")
)


def check_safe_to_overwrite(spark: SparkSession, output_dir: str) -> None:
    """Raise if the directory contains anything but previous output, so a typo cannot lose data."""
    for name in HadoopPath(spark, output_dir).names():
        if not name.startswith(_SPARK_OUTPUT_PREFIXES + _MARKER_FILE_PREFIXES):
            raise FileExistsError(
                f"{output_dir} holds {name}, which is not part of an earlier output"
            )


def check_no_path_overlap(spark: SparkSession, *paths: str | None) -> None:
    """Raise on identical or nested paths or globs: one would overwrite or be read as another."""
    qualified_paths = [
        f"{HadoopPath(spark, path).qualified()}/" for path in paths if path
    ]
    for parent, child in permutations(qualified_paths, 2):
        if child.startswith(parent) or fnmatchcase(child, f"{parent}*"):
            raise ValueError(f"{child} must lie outside {parent}")


def overwrite_writer(df: DataFrame, output_dir: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``output_dir`` is safe to overwrite."""
    check_safe_to_overwrite(df.sparkSession, output_dir)
    return df.write.mode("overwrite")


def save_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with ``df`` as Parquet and return the saved table."""
    overwrite_writer(df, output_dir).parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)
