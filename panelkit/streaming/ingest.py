"""Streaming jobs that ingest rows into an append-only table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelkit.columns import RAW_LOCATION_COLUMNS, REPORT_COLUMNS
from panelkit.operators.cleanse import clean_report_rows
from panelkit.operators.grouping import aggregate_within_partitions
from panelkit.streaming.job import ReportStreamJob, StreamJob

_DEDUP_COLUMNS = ("file_path", *REPORT_COLUMNS)
# Join on hash buckets of the file path to bound the broadcast size for any number of files.
_FILE_BUCKETS = 1 << 16


class CleanReportsJob(ReportStreamJob):
    """Appends each incoming report row to either the clean table or the quarantine table."""

    SCHEMA = """
        file_path string, record_date date, state string, country string, confirmed int,
        deaths int, recovered int
    """

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"clean": stream_df.writeStream.foreachBatch(self.take)}

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append to the clean and quarantine tables, skipping any that already has this batch."""
        with self.screening(batch_df, batch_id) as flagged_df:
            self.table.append(
                clean_report_rows(flagged_df, self.aliases, strict=False), step=batch_id
            )


class DeduplicateReportsJob(StreamJob):
    """Deduplicates reports, regardless of how often or how late they are redelivered.

    Deduplication state can never expire, so Spark's state store would hold a second copy of the
    table, on the heap by default. The output table serves as the state instead, and each batch ID
    is applied at most once.
    """

    SCHEMA = """
        file_path string, province_state string, country_region string, last_update string,
        confirmed int, deaths int, recovered int, latitude double, longitude double
    """

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"distinct": stream_df.writeStream.foreachBatch(self.take)}

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's reports that are not already in the table."""
        if self.table.latest().includes(batch_id):
            return
        new_reports_df = find_new_reports(batch_df, self.table.read())
        # Clustering by location improves compression, both on disk and in later shuffles.
        self.table.append(
            new_reports_df.sortWithinPartitions(F.xxhash64(*RAW_LOCATION_COLUMNS)),
            step=batch_id,
        )


def find_new_reports(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return distinct incoming reports not in ``stored_df``, by null-safe equality on all columns.

    Duplicates always share a file path, so other stored files are filtered out before the shuffle.
    """
    bucket = F.pmod(F.xxhash64("file_path"), F.lit(_FILE_BUCKETS))
    buckets_df = F.broadcast(incoming_df.select(bucket.alias("bucket")).distinct())
    stored_subset_df = stored_df.join(
        buckets_df, bucket == F.col("bucket"), "left_semi"
    )
    combined_df = incoming_df.select(*_DEDUP_COLUMNS, F.lit(False).alias("seen"))
    combined_df = combined_df.union(
        stored_subset_df.select(*_DEDUP_COLUMNS, F.lit(True))
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*_DEDUP_COLUMNS).agg(F.max("seen").alias("seen"))

    return (
        aggregate_within_partitions(combined_df, RAW_LOCATION_COLUMNS, deduplicate)
        .filter(~F.col("seen"))
        .drop("seen")
    )
