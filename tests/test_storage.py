"""Tests for table commits and the shared checkpoint directory."""

import re
import subprocess
import sys
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from panelkit.storage.filesystem import HadoopPath
from panelkit.storage.scratch import create_temp_dir, get_checkpoint_dir
from panelkit.storage.tables import AppendTable, KeyedTable, open_table
from tests.comparing import assert_same_rows
from tests.stopping import SimulatedCrash, stopped_at_commit

SCHEMA = "key int, value int"


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_segments=2)
    rng = Random(1)
    expected = {key: rng.randrange(10**9) for key in range(3000)}
    table.upsert(spark.createDataFrame(expected.items(), SCHEMA).coalesce(1))
    base_segment = table.latest().segments[0]

    for _ in range(5):
        changes = {key: rng.choice([None, 1, 2]) for key in rng.sample(range(-4, 8), 6)}
        changes_df = spark.createDataFrame(changes.items(), SCHEMA).coalesce(1)
        table.upsert(changes_df, delete_when=F.isnull("value"))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(table.read(), expected.items())
    assert (
        table.latest().segments[0] == base_segment and len(table.latest().segments) == 2
    )

    table.compact()
    assert_same_rows(table.read(), expected.items())
    assert base_segment in [
        Path(segment_dir).name for segment_dir in table.unused_segments()
    ]


@pytest.fixture
def dated_table(spark, tmp_path):
    """Return a month-partitioned table of 100 daily rows from January 1, with one row updated."""
    key_columns = ["key", "record_date"]
    table = KeyedTable(
        spark, str(tmp_path), f"{SCHEMA}, record_date date", key_columns, by_month=True
    )
    df = spark.range(100).selectExpr(
        "NULL AS key", "DATE '2020-01-01' + int(id) AS record_date"
    )
    table.upsert(df.withColumn("value", F.lit(1)))
    table.upsert(df.filter("record_date = '2020-02-02'").withColumn("value", F.lit(2)))
    return table


def test_read_after_small_upsert_avoids_shuffle(dated_table):
    plan = dated_table.read()._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Sort" not in plan
    assert_same_rows(dated_table.read().groupBy("value").count(), [(1, 99), (2, 1)])


def test_read_after_large_upsert_shuffles_only_affected_dates(dated_table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = dated_table.read()._jdf.queryExecution().executedPlan().toString()
    _, shuffle_subplan = plan.split("Exchange")
    assert re.search("Filter .* = 2020-02-02", shuffle_subplan.split("FileScan")[0])
    assert_same_rows(dated_table.read().groupBy("value").count(), [(1, 99), (2, 1)])


def test_read_by_date_prunes_other_month_partitions(spark, dated_table, tmp_path):
    for _ in range(2):
        df = dated_table.read([date(2020, 2, 1), date(2020, 2, 2)])
        assert_same_rows(df.select("value"), [(1,), (2,)])
        assert {Path(file).parent.name for file in df.inputFiles()} == {"month=2020-02"}
        open_table(spark, str(tmp_path)).compact()


def test_append_is_idempotent_per_step_across_table_instances(spark, tmp_path):
    df = spark.createDataFrame([(1, 1)], SCHEMA).coalesce(1)
    applied = [
        AppendTable(spark, str(tmp_path), SCHEMA, max_segments=2).append(df, step=step)
        for step in (0, 0, 1, 0, 5, 5)
    ]
    assert applied == [True, False, True, False, True, False]
    assert AppendTable(spark, str(tmp_path), SCHEMA).read().count() == 3


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert table.read().collect() == []
    table.upsert(spark.createDataFrame([(1, 1)], SCHEMA), step=1)
    snapshot_df = table.read()
    update_df = spark.createDataFrame([(1, 2)], SCHEMA)

    with pytest.raises(SimulatedCrash), stopped_at_commit(tmp_path.name):
        table.upsert(update_df, step=2)
    assert_same_rows(table.read(), [(1, 1)])
    assert len(table.unused_segments()) == 1

    assert table.upsert(update_df, step=2)
    assert_same_rows(table.read(), [(1, 2)])
    assert_same_rows(snapshot_df, [(1, 1)])


def test_write_rejects_directory_with_different_table_type(spark, tmp_path):
    df = spark.createDataFrame([(1, 1)], SCHEMA)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(df, step=0)
    with pytest.raises(ValueError, match="holds a different table"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(df, step=0)
    assert isinstance(open_table(spark, str(tmp_path)), KeyedTable)


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit_path = HadoopPath(spark, str(tmp_path)) / "commit.json"
    commit_path.create_text("first é")
    with pytest.raises(FileExistsError):
        commit_path.create_text("second")
    assert commit_path.read_text() == "first é"


def session_stub(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_temp_dirs_are_unique_and_under_checkpoint_dir(spark):
    temp_dirs = {Path(create_temp_dir(spark, "job")) for _ in range(2)}
    assert [temp_dir.parent for temp_dir in temp_dirs] == [
        Path(get_checkpoint_dir(spark))
    ] * 2


def test_checkpoint_dir_comes_from_cluster_config():
    cluster_session = session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs://example/shared/"}
    )
    assert get_checkpoint_dir(cluster_session) == "hdfs://example/shared"


def test_checkpoint_dir_config_is_required_outside_local_mode(spark):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_stub("yarn", {}))
    assert Path(get_checkpoint_dir(spark).removeprefix("file:")).is_dir()


def test_default_session_cleans_up_checkpoints_on_exit(tmp_path):
    script = f"""
from pyspark.sql import SparkSession
from panelkit.storage.scratch import materialize
settings = {{"spark.checkpoint.dir": "{tmp_path}", "spark.ui.enabled": "false"}}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
assert materialize(spark.range(9)).count() == 9
"""
    # Capturing the output also waits for the JVM to exit, since it inherits the pipes.
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, capture_output=True, check=True
    )
    assert not [file for file in tmp_path.rglob("*") if file.is_file()]
