"""Quarantine table for rejected report rows that need correction."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from panelkit.columns import REJECT_COLUMNS
from panelkit.sinks.folders import overwrite_writer

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = """
    file_path string, province_state string, country_region string, last_update string,
    confirmed int, deaths int, recovered int, latitude double, longitude double, reason string
"""


def write_quarantine(rejected_df: DataFrame, output_dir: str) -> dict[str, int]:
    """Overwrite the quarantine table with the rejected rows; log and return counts by reason."""
    quarantine_df = rejected_df.select(*REJECT_COLUMNS)
    overwrite_writer(quarantine_df, output_dir).parquet(output_dir)
    counts = dict(
        read_quarantine(quarantine_df.sparkSession, output_dir)
        .groupBy("reason")
        .count()
        .collect()
    )
    for reason, count in sorted(counts.items()):
        log.warning("quarantined %d rows in %s: %s", count, output_dir, reason)
    return counts


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the rejected rows written by `write_quarantine`."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
