"""Parquet tables with atomic commits.

Spark writes each batch to its own directory, called a segment. A small commit file then lists the
segments that make up the table. Readers follow the latest commit, so partial writes are never
visible and a directory is never read while it is being written. Each table supports one writer at
a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.columns import DATE
from panelkit.functions.dates import date_filter
from panelkit.operators.grouping import partition_by
from panelkit.storage.filesystem import HadoopPath
from panelkit.storage.scratch import get_broadcast_threshold, estimate_size_bytes

_DATE_COLUMNS = (DATE, "recordDate")
# Placeholder for a null date in segment statistics and month partition names.
_NULL_DATE_MARKER = "none"


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its segments, oldest first, and the last applied step.

    ``facts`` holds small writer-supplied metadata that would otherwise require a table scan.
    ``notes`` holds per-segment statistics (``dates``, ``rows`` and ``key_bytes``) collected at
    write time, and ``last_dates`` lists the dates in the last write.
    """

    schema: str
    key: list[str]
    version: int = 0
    step: int | None = None
    segments: list[str] = field(default_factory=list)
    facts: dict[str, Any] = field(default_factory=dict)
    by_month: bool = False
    notes: dict[str, dict[str, Any]] = field(default_factory=dict)
    last_dates: list[str] = field(default_factory=list)

    def includes(self, step: int | None) -> bool:
        """Return whether a write with the given step has already been applied."""
        return step is not None and self.step is not None and step <= self.step

    def after(self, step: int | None, facts: Mapping[str, Any] | None = None) -> Commit:
        """Return a copy of this commit updated with a write's ``step`` and ``facts``."""
        step = self.step if step is None else step
        return replace(self, step=step, facts={**self.facts, **(facts or {})})


class CommittedTable:
    """Base class for tables stored as committed segments.

    A write may include a ``step``, a monotonically increasing number such as a batch ID. The step
    is committed with the data and never reapplied, which makes retries idempotent. Exceeding
    ``max_segments`` triggers compaction of the newer segments. ``options`` are passed to the Parquet
    writer. A table created with ``by_month`` partitions every segment by month.
    """

    _BOOKKEEPING = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        *,
        options: Mapping[str, str] | None = None,
        max_segments: int | None = 24,
        by_month: bool = False,
    ):
        self._spark = spark
        self._root = HadoopPath(spark, path)
        self._empty = Commit(" ".join(schema.split()), list(key), by_month=by_month)
        self._schema = StructType.fromDDL(schema + self._BOOKKEEPING)
        self._date = next(
            (name for name in _DATE_COLUMNS if name in self._schema.names), None
        )
        self._options = dict(options or {})
        self._max_segments = max_segments

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit if the table has never been written."""
        commit = _latest_commit(self._root) or self._empty
        if Commit(commit.schema, commit.key, by_month=commit.by_month) != self._empty:
            raise ValueError(
                f"{self._root} holds a different table, of {commit.schema}"
            )
        if commit.segments != list(commit.notes):
            raise ValueError(
                f"{self._root} was written by version 0.1 and must be built again"
            )
        return commit

    def read(self, dates: Collection[date | None] | None = None) -> DataFrame:
        """Read a snapshot that is unaffected by later writes, optionally filtered to ``dates``."""
        return self._combine(self.latest(), 0, dates)

    def compact(self) -> None:
        """Rewrite the table as one segment."""
        self._fold(self.latest(), keep=0)

    def unused_segments(self) -> list[str]:
        """List paths orphaned by compaction or aborted writes. Delete them only between writes."""
        live_segments = set(self.latest().segments)
        segments_dir = self._root / "segments"
        return [
            f"{segments_dir}/{name}"
            for name in segments_dir.names()
            if name not in live_segments
        ]

    def _add(self, base: Commit, segment: str, stats: dict[str, Any]) -> None:
        base = replace(base, last_dates=stats["dates"])
        commit = self._commit(base, base.segments, segment, stats)
        if self._max_segments and len(commit.segments) > self._max_segments:
            # Rewrite the oldest segment only once the others combined are at least as large.
            oldest_size, *newer_sizes = [
                self._segment(name).size() for name in commit.segments
            ]
            self._fold(commit, keep=1 if oldest_size > sum(newer_sizes) else 0)

    def _fold(self, base: Commit, keep: int) -> None:
        compacted = self._write(self._combine(base, keep), "compacted")
        self._commit(base, base.segments[:keep], *compacted)

    def _combine(
        self, commit: Commit, start: int, dates: Collection | None = None
    ) -> DataFrame:
        """Merge the commit's segments from index ``start`` onward into one DataFrame."""
        return self._scan(commit, commit.segments[start:], dates)

    def _scan(
        self, commit: Commit, segments: Sequence[str], dates: Collection | None
    ) -> DataFrame:
        """Scan the segments, pruning directories that contain none of the requested dates."""
        paths = []
        for name in segments:
            segment_dates = set(commit.notes[name]["dates"])
            if dates is not None:
                segment_dates &= {str(day or _NULL_DATE_MARKER) for day in dates}
            subdirs = {
                f"/month={day[:7]}" if commit.by_month else "" for day in segment_dates
            }
            paths += [f"{self._segment(name)}{subdir}" for subdir in sorted(subdirs)]
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return df if dates is None else df.filter(date_filter(dates, self._date))

    def _write(self, df: DataFrame, label: str) -> tuple[str, dict[str, Any]]:
        """Write a segment and return its name and statistics."""
        name = f"{label}-{uuid.uuid4().hex}"
        df = df.to(self._schema)
        observation = Observation()
        date_col = F.col(self._date) if self._date else F.lit(None).cast("date")
        dates = F.collect_set(date_col).cast("array<string>")
        dates = F.array_append(
            dates, F.when(F.count("*") > F.count(date_col), _NULL_DATE_MARKER)
        )
        key_bytes = estimate_size_bytes(df.select(self._empty.key)).alias("key_bytes")
        row_count = F.count("*").alias("rows")
        df = df.observe(
            observation, F.array_join(dates, " ").alias("dates"), row_count, key_bytes
        )

        partition_cols = ["month"] if self._empty.by_month else []
        if partition_cols:
            df = df.withColumn(
                "month",
                F.nvl(date_col.cast("string").substr(1, 7), F.lit(_NULL_DATE_MARKER)),
            )
        if self._date:
            # Sorting by date lets date-filtered reads skip most of each file.
            df = df.sortWithinPartitions(*partition_cols, self._date)
        writer = df.write.options(**self._options)
        writer.parquet(str(self._segment(name)), partitionBy=partition_cols or None)
        return name, observation.get | {
            "dates": sorted(observation.get["dates"].split())
        }

    def _commit(
        self,
        base: Commit,
        retained_segments: list[str],
        segment: str,
        stats: dict[str, Any],
    ) -> Commit:
        segment_stats = {name: base.notes[name] for name in retained_segments} | {
            segment: stats
        }
        commit = replace(
            base,
            version=base.version + 1,
            segments=list(segment_stats),
            notes=segment_stats,
        )
        _commit_file(self._root, commit.version).create_text(json.dumps(asdict(commit)))
        return commit

    def _segment(self, name: str) -> HadoopPath:
        return self._root / f"segments/{name}"


class AppendTable(CommittedTable):
    """An append-only table."""

    def append(
        self,
        df: DataFrame,
        *,
        step: int | None = None,
        label: str = "rows",
        if_any: bool = False,
        facts: Mapping[str, Any] | None = None,
    ) -> bool:
        """Append a segment prefixed with ``label``. Return False if ``step`` is already committed.

        ``facts`` are committed with the data. With ``if_any``, an empty write is not committed and
        also returns False.
        """
        base = self.latest()
        if base.includes(step):
            return False
        segment, stats = self._write(df, label)
        if if_any and not stats["dates"]:
            return False
        self._add(base.after(step, facts), segment, stats)
        return True


class KeyedTable(CommittedTable):
    """A merge-on-read table with one row per key.

    A write stores only the changed rows, so its cost does not grow with the table. A read
    deduplicates only the newer segments and anti-joins the oldest, which holds most of the data,
    against their keys. If those keys are too large to broadcast, a key that includes a date still
    limits the shuffle to the changed dates.
    """

    _BOOKKEEPING = ", _version bigint, _deleted boolean"

    def upsert(
        self,
        df: DataFrame,
        *,
        delete_when: Column | None = None,
        step: int | None = None,
        facts: Mapping[str, Any] | None = None,
    ) -> bool:
        """Upsert ``df``, which must be unique by key, deleting keys where ``delete_when`` is true.

        ``facts`` are committed with the data. Return False if ``step`` is already committed.
        """
        base = self.latest()
        if base.includes(step):
            return False
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        self._add(
            base.after(step, facts),
            *self._write(_with_version_metadata(df, base, is_deleted), "changes"),
        )
        return True

    def overwrite(self, df: DataFrame, *, step: int | None = None) -> bool:
        """Overwrite the table with ``df``, which must be unique by key.

        Return False if ``step`` is already committed.
        """
        base = self.latest()
        if base.includes(step):
            return False
        self._commit(
            base.after(step),
            [],
            *self._write(_with_version_metadata(df, base, F.lit(False)), "all"),
        )
        return True

    def read(self, dates: Collection[date | None] | None = None) -> DataFrame:
        if dates is not None and self._date not in self._empty.key:
            raise ValueError(f"{self._root} has no date in its key")
        return super().read(dates).drop("_version", "_deleted")

    def written_rows(self) -> DataFrame:
        """Scan the live segments without merging. Unlike `read`, this includes superseded rows."""
        commit = self.latest()
        df = self._scan(commit, commit.segments, None)
        return df.filter(~F.col("_deleted")).drop("_version", "_deleted")

    def _combine(
        self, commit: Commit, start: int, dates: Collection | None = None
    ) -> DataFrame:
        key = commit.key
        newer_segments = commit.segments[start + 1 :]
        df = self._scan(commit, commit.segments[start : start + 1], dates)
        newer_stats = [commit.notes[name] for name in newer_segments]
        if changed_dates := parse_dates(
            {day for stats in newer_stats for day in stats["dates"]}
        ):
            changes_df = self._scan(commit, newer_segments, dates)
            if sum(
                stats["key_bytes"] for stats in newer_stats
            ) <= get_broadcast_threshold(self._spark):
                changed_keys_df = changes_df.select(
                    [F.col(name).alias(f"_changed_{name}") for name in key]
                )
                join_condition = [
                    F.col(name).eqNullSafe(F.col(f"_changed_{name}")) for name in key
                ]
                unchanged_df = df.join(
                    F.broadcast(changed_keys_df), join_condition, "left_anti"
                )
                df = unchanged_df.union(
                    _keep_latest_per_key(changes_df, key)
                    if len(newer_segments) > 1
                    else changes_df
                )
            else:
                needs_merge = (
                    date_filter(changed_dates, self._date)
                    if self._date in key
                    else F.lit(True)
                )
                unchanged_df = df.filter(~needs_merge.eqNullSafe(True))
                row_count = sum(
                    commit.notes[name].get("rows", 0)
                    for name in commit.segments[start:]
                )
                # Partition by time series: each is bounded in size by the number of dates, and its
                # rows compress much better when colocated.
                series_key = [name for name in key if name != self._date] or key
                versions_df = partition_by(
                    df.filter(needs_merge).union(changes_df), series_key, row_count
                )
                df = unchanged_df.union(_keep_latest_per_key(versions_df, key))
        # Retain tombstones as long as an older segment may still contain their keys.
        return df if start else df.filter(~F.col("_deleted"))


def parse_dates(date_strings: Collection[str]) -> list[date | None]:
    """Parse the ISO date strings stored in a commit, mapping the null marker to None."""
    return [
        None if day == _NULL_DATE_MARKER else date.fromisoformat(day)
        for day in date_strings
    ]


def open_table(spark: SparkSession, path: str) -> AppendTable | KeyedTable:
    """Open an existing table using the schema and key recorded in its latest commit."""
    commit = _latest_commit(HadoopPath(spark, path))
    if commit is None:
        raise FileNotFoundError(f"no table has been committed at {path}")
    table_cls = KeyedTable if commit.key else AppendTable
    return table_cls(spark, path, commit.schema, commit.key, by_month=commit.by_month)


def _keep_latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    is_latest = F.max("_version").over(Window.partitionBy(*key)) == F.col("_version")
    return df.withColumn("_newest", is_latest).filter("_newest").drop("_newest")


def _with_version_metadata(
    df: DataFrame, base: Commit, is_deleted: Column
) -> DataFrame:
    return df.withColumns({"_version": F.lit(base.version + 1), "_deleted": is_deleted})


def _commit_file(root: HadoopPath, version: int) -> HadoopPath:
    return root / f"commits/{version:012d}.json"


def _latest_commit(root: HadoopPath) -> Commit | None:
    """Return the latest commit, or None if there are no commits.

    Versions are contiguous from 1, so an exponential search avoids listing every commit file.
    """

    def is_missing(version: int) -> bool:
        return not _commit_file(root, version).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = bisect_left(range(1, upper_bound), True, key=is_missing)
    return (
        Commit(**json.loads(_commit_file(root, version).read_text()))
        if version
        else None
    )
