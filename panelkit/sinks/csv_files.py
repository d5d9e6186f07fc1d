"""Write CSV files with headers, preserving string values exactly."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from panelkit.sinks.folders import overwrite_writer
from panelkit.sources.dialect import CSV_WITH_HEADER_OPTIONS, LINE_BREAK_MARKERS
from panelkit.storage.filesystem import HadoopPath

PER_TASK = "per-task"
ROWS_PER_TASK_FILE = 5_000_000

FileCount = int | Literal["per-task"]


def write_csv(
    df: DataFrame,
    output_dir: str,
    files: FileCount = PER_TASK,
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite ``output_dir`` with exactly ``files`` CSV files, regardless of the row count.

    Rows are repartitioned rather than coalesced to preserve upstream parallelism. With `PER_TASK`
    there is no shuffle: each task writes its own file and rolls over after `ROWS_PER_TASK_FILE`
    rows. An empty marker file tells readers whether any value contains a line break.
    """
    per_task = files == PER_TASK
    size_options = {"maxRecordsPerFile": ROWS_PER_TASK_FILE if per_task else 0}
    write_options = {**CSV_WITH_HEADER_OPTIONS, **size_options, **(options or {})}

    text = F.concat_ws(
        "", *[f"`{name}`" for name, dtype in df.dtypes if dtype == "string"]
    )
    observation = Observation()
    multiline_count = F.count_if(text.contains("\n") | text.contains("\r"))
    output_df = df if per_task else df.repartition(files)
    overwrite_writer(
        output_df.observe(observation, multiline_count.alias("broken")), output_dir
    ).options(**write_options).csv(output_dir)

    output_path = HadoopPath(df.sparkSession, output_dir)
    if not per_task:
        # Spark skips empty partitions but writes a header-only file for an empty DataFrame.
        for _ in range(
            files - sum(name.startswith("part-") for name in output_path.names())
        ):
            df.limit(0).write.mode("append").options(**write_options).csv(output_dir)
    (output_path / LINE_BREAK_MARKERS[observation.get["broken"] > 0]).create_text("")
