"""Restore delivered files from the line archive, a table with one row per line of each file."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.text import is_blank
from panelkit.storage.filesystem import HadoopPath
from panelkit.storage.scratch import prepare_lookup

LINES_PER_CHUNK = 50_000

# Paths come from data, so they are percent-encoded before writing. The escape character is then
# prepended to empty, hidden or parent (..) segments, and appended to directories named *.csv.
_ESCAPE_CHAR = "!"
_ESCAPE_PATTERN = re.compile(r"(?<=/)(?=[._/])|(?<=\.csv)(?=/)")
# Names that exceed the filesystem's length limit are split across nested directories.
_CONTINUATION = "$/"
_MAX_NAME_BYTES = 240


def filter_csv_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines of ``.csv`` files."""
    return lines.filter(
        F.col("file_path").endswith(".csv") & ~is_blank(F.col("line_text"))
    )


def restore_files(
    lines: DataFrame, output_dir: str, lines_per_piece: int = LINES_PER_CHUNK
) -> str:
    """Write the archived CSV files under ``output_dir`` and return a glob for reading them.

    Large files are split into chunks that are written in parallel under ``output_dir/piece-N``.
    Each chunk keeps the original file name and header, so readers see the same rows and paths
    whether or not a file was split.
    """
    root = HadoopPath(lines.sparkSession, output_dir)
    (root / "piece-0").make_folder()

    lines = filter_csv_lines(lines)
    chunks = lines.withColumn("piece", F.floor(F.col("line_no") / lines_per_piece))
    if not lines.filter(~F.col("line_no").between(0, lines_per_piece - 1)).isEmpty():
        headers = lines.join(
            prepare_lookup(_find_headerless_chunks(chunks)), ["file_path", "line_no"]
        )
        chunks = chunks.unionByName(headers)

    # Readers treat a trailing carriage return as part of the line ending, so double it to keep it.
    text = F.col("line_text")
    text = F.when(text.endswith("\r"), F.concat(text, F.lit("\r"))).otherwise(text)
    target = F.concat(F.lit("piece-"), "piece", F.lit("/"), "file_path")
    (
        chunks.select(target.alias("target"), "line_no", text.alias("line_text"))
        .repartition("target")
        .sortWithinPartitions("target", "line_no")
        .mapInArrow(partial(_write_files, root.qualified()), "files bigint")
        .write.format("noop")
        .mode("append")
        .save()
    )
    return f"{root}/piece-*"


def archived_path(restored_path: Column) -> Column:
    """Decode a restored file's path back to its original path in the archive."""
    return F.url_decode(
        F.replace(F.replace(restored_path, F.lit(_CONTINUATION)), F.lit(_ESCAPE_CHAR))
    )


def _find_headerless_chunks(chunks: DataFrame) -> DataFrame:
    """Return every chunk but the first of each file, with the ``line_no`` of the file's header."""
    chunk_starts = chunks.groupBy("file_path", "piece").agg(
        F.min("line_no").alias("start")
    )
    with_header_line = chunk_starts.withColumn(
        "line_no", F.min("start").over(Window.partitionBy("file_path"))
    )
    return with_header_line.filter(F.col("start") > F.col("line_no")).drop("start")


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted lines to their files via a temp file and rename, so retries are idempotent."""
    filesystem, root = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", root_uri), safe=":/@")
    )
    file_count = 0
    for target, text_blocks in groupby(
        _group_lines_by_target(batches), key=itemgetter(0)
    ):
        encoded_path = _encode_path(target)
        parent_dir = posixpath.dirname(f"{root}/{encoded_path}")
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(temp_path) as out:
            for _, text in text_blocks:
                out.write(text.encode())
        filesystem.move(temp_path, f"{root}/{encoded_path}")
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _encode_path(path: str) -> str:
    def split_long_name(name: str) -> str:
        """Split a long name from the right so that the last segment keeps the extension."""
        ends = reversed(range(len(name), 0, -_MAX_NAME_BYTES))
        return _CONTINUATION.join(
            name[max(end - _MAX_NAME_BYTES, 0) : end] for end in ends
        )

    return _ESCAPE_PATTERN.sub(
        _ESCAPE_CHAR,
        "/".join(map(split_long_name, quote(path, safe="/ ()").split("/"))),
    )


def _group_lines_by_target(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str]]:
    """Yield ``(target, text)`` for each run of consecutive lines with the same target in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["target"])
        run_ends = runs.run_ends.to_pylist()
        for target, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield target, "\n".join(batch["line_text"][start:end].to_pylist()) + "\n"
