"""Tests for physical plans and fallback paths that only matter at production data volumes."""

import re

import pytest
from pyspark.sql import functions as F

from panelkit.operators import documents
from panelkit.operators.lookups import join_lookup
from panelkit.operators.rows import with_global_row_number, repeat_rows
from panelkit.plans.catalog import discover_queries
from panelkit.storage.scratch import prepare_lookup
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from tests.warehouses import create_table_df, make_daily_series

QUERIES = discover_queries()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
UNTUNED_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"} | UNTUNED_CONF)
    return lambda name: get_executed_plan(QUERIES[name].run(spark, awkward_dir))


def test_daily_deltas_uses_one_shuffle_and_no_join(plan):
    plan_text = plan("daily_deltas")
    assert plan_text.count("Exchange hashpartitioning") == 1
    assert plan_text.count("Sort [") == plan_text.count("Window [") == 1
    assert "Join" not in plan_text and "rangepartitioning" not in plan_text


def test_daily_totals_uses_partial_aggregation_and_column_pruning(plan):
    plan_text = plan("daily_totals")
    assert (
        "partial_sum" in plan_text and plan_text.count("Exchange hashpartitioning") == 1
    )
    assert "latitude" not in plan_text and "received_at" not in plan_text


def test_filters_are_pushed_down_to_scan(plan):
    assert "PushedFilters: [IsNull(province_state)]" in plan("missing_state_rows")
    assert "StringContains(province_state,,)" in plan("compound_state_rows")
    assert "GreaterThan(total_confirmed,0)" in plan("doubling_times")


def test_growth_window_subquery_filter_is_pushed_down_to_scan(
    spark, awkward_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    fits_df = QUERIES["growth_trend_fit"].run(spark, awkward_dir)
    assert re.search(
        r"DataFilters: \[.*\(record_date#\d+ > .*Subquery", get_executed_plan(fits_df)
    )


@pytest.mark.parametrize("name", ["revision_change_feed", "store_reconciliation"])
def test_panel_comparison_does_not_shuffle_densified_rows(plan, name):
    plan_text = plan(name)
    assert "Join" not in plan_text and "hashpartitioning(state" in plan_text
    assert not re.search(r"Exchange hashpartitioning\([^)]*record_date", plan_text)


def test_upsert_computes_and_shuffles_each_join_side_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        documents, "materialize", lambda df: plans.append(get_executed_plan(df)) or df
    )
    input_dfs = (
        create_table_df(
            spark, "stored_documents", make_daily_series("Avon", "Aland", [n])
        )
        for n in (1, 2)
    )
    documents.find_documents_to_upsert(*map(documents.to_documents, input_dfs))
    (plan_text,) = plans
    assert (
        plan_text.count("Exchange"),
        plan_text.count("Join"),
        plan_text.count("Sort ["),
    ) == (2, 1, 2)


def test_top_n_queries_apply_limit_per_partition(plan):
    assert re.search(r"WindowGroupLimit .* 25, Partial", plan("daily_top_places"))
    assert "TakeOrderedAndProject(limit=25" in plan("latest_top_table")


@pytest.mark.parametrize(
    "name",
    [
        "alias_candidates",
        "census_region_rollup",
        "country_population_ranking",
        "csv_schema_inference",
        "dashboard_feed_build_job",
        "header_aligned_cleanse_job",
        "incremental_totals_merge",
        "place_identity_clusters",
        "refresh_republish_job",
        "revision_change_feed",
        "schema_drift_archive_job",
        "totals_version_history",
    ],
)
def test_results_match_reference_sql_with_auto_broadcast_disabled(
    spark, awkward_dir, configure, name
):
    configure(NO_BROADCAST_CONF | NO_COALESCE_CONF)
    result_df = QUERIES[name].run(spark, awkward_dir)
    assert_same_table(result_df.toArrow(), run_sql(QUERIES[name].sql, awkward_dir))
    plan_text = get_executed_plan(result_df)
    assert "Broadcast" not in plan_text or re.search(
        r"xxhash64\(.*\) (IN|=) ", plan_text
    ), "not just hot keys"


@pytest.fixture
def skewed(spark):
    """Return 300,000 rows, a third of which share a single hot key."""
    key = F.when(F.col("id") < 100_000, -1).otherwise(F.col("id"))
    df = spark.range(0, 300_000, numPartitions=12)
    return df.select(key.alias("key"), F.xxhash64("id").alias("load"))


def test_lookup_is_broadcast_when_actual_size_is_small(skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    lookup_df = skewed.groupBy(F.signum("key").cast("bigint").alias("key")).count()
    assert "BroadcastHashJoin" in get_executed_plan(
        skewed.join(prepare_lookup(lookup_df), "key")
    )


def test_skew_join_splits_hot_key_when_lookup_is_large(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "10k",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        }
    )
    joined_df = skewed.join(prepare_lookup(skewed.groupBy("key").count()), "key")
    assert len(joined_df.toArrow()) == 300_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_does_not_shuffle_hot_key(skewed, configure, how):
    configure(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    lookup_df = (
        skewed.groupBy("key")
        .count()
        .filter(f"pmod(key, 2) = {int(how != 'left_anti')}")
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    checksum_exprs = "count(*)", "bit_xor(xxhash64(*))"
    assert_same_rows(
        joined_df.selectExpr(*checksum_exprs),
        skewed.join(lookup_df, "key", how).selectExpr(*checksum_exprs),
    )
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 40_000


def test_global_row_numbering_is_distributed_across_partitions(skewed, configure):
    configure(NO_COALESCE_CONF)
    numbered_df = with_global_row_number(skewed, ["key", "load"])
    actual = numbered_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert actual["row_no"].to_pylist() == list(range(1, 300_001))
    assert actual.equals(actual.sort_by([("key", "ascending"), ("load", "ascending")]))
    assert (
        max(count["counts"] for count in actual["task"].value_counts().to_pylist())
        < 75_000
    )


def test_rows_are_repeated_in_blocks(spark):
    copies = [("once", 1), ("a block", 10_000), ("many", 25_001)]
    repeated_df = repeat_rows(
        spark.createDataFrame(copies, "name string, copies bigint"), "copies"
    )
    assert_same_rows(repeated_df.groupBy("name").count(), copies)
