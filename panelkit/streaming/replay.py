"""Replay stored data through a streaming job to rebuild its table or test restart recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from panelkit.sources.line_archive import restore_files
from panelkit.sources.report_files import stream_report_files
from panelkit.sources.warehouse import stream_parquet
from panelkit.storage.filesystem import HadoopPath
from panelkit.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay_rows(
    job: StreamJob, df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay all rows through the job in hash-partitioned batches and return its output table.

    The job stops after each batch and restarts from its checkpoint. Each batch is written by a
    separate scan, because a partitioned write would sort every input split in memory.
    """
    spark = df.sparkSession
    job_dir = HadoopPath(spark, job.folder)
    staging_dir = job_dir / "waiting"
    input_dir = job_dir / "inbox"
    batch_col = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))

    input_dir.make_folder()
    stream_df = stream_parquet(spark, str(input_dir), df.schema)
    for batch_index in range(num_batches):
        batch_name = f"batch-{batch_index}"
        observation = Observation()
        batch_df = df.filter(batch_col == batch_index).observe(
            observation, F.count("*").alias("rows")
        )
        batch_df.write.parquet(str(staging_dir / batch_name))
        if observation.get["rows"]:
            (staging_dir / batch_name).move_to(input_dir / batch_name)
            job.run(stream_df)
    return job.table.read()


def replay_files(
    job: StreamJob, lines_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Like `replay_rows`, but replay whole CSV files restored from a line archive."""
    input_dir = f"{job.folder}/inbox"
    batch_col = F.pmod(F.xxhash64("file_path"), F.lit(num_batches))
    for batch_index in range(num_batches):
        restore_files(
            lines_df.filter(batch_col == batch_index),
            f"{input_dir}/batch-{batch_index}",
        )
        job.run(stream_report_files(lines_df.sparkSession, f"{input_dir}/*/*"))
    return job.table.read()
