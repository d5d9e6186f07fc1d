from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from panelkit.llm.workspace import run_materialized_steps
from tests.comparing import assert_same_rows


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_deletes_intermediate_table_after_next_write_and_preserves_input(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_dirs, exists_by_step = [], []

    def double_ids(df):
        input_dirs.append(get_input_dir(df))
        exists_by_step.append([path.exists() for path in input_dirs])
        return df.withColumn("id", 2 * F.col("id"))

    result_df = run_materialized_steps(
        spark.read.parquet(str(tmp_path / "input")), [double_ids] * 4
    )
    assert exists_by_step[-1] == [True, False, False, True]
    assert [path.exists() for path in input_dirs] == [True, False, False, False]
    assert_same_rows(result_df, [(0,), (16,), (32,)])


def test_deletes_intermediate_table_when_step_fails(spark):
    input_dirs = []

    def failing_step(df):
        input_dirs.append(get_input_dir(df))
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        run_materialized_steps(spark.range(3), [lambda df: df, failing_step])
    assert not input_dirs[0].exists()
