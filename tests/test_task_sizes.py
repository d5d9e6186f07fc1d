"""Tests that rows per task stay bounded as the input grows. All reports are synthetic."""

import re

import pytest

from panelkit.operators import grouping
from panelkit.plans.catalog import discover_queries
from tests.comparing import assert_same_table, run_sql
from tests.warehouses import report, make_daily_series, write_warehouse

QUERIES = discover_queries()


@pytest.fixture
def cores(spark) -> int:
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def warehouse(tmp_path, monkeypatch, cores) -> str:
    """Lower ROWS_PER_TASK and write enough rows for multiple task waves, including a hot key."""
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(grouping, "_ROWS_PER_PROBE", 1)
    states = [f"State {i}" for i in range(8 * cores)]
    reports = [
        report(f"Town, {state}", "Aland", n, n) for state in states for n in (1, 2, 3)
    ]
    reports += [report(None, "Aland", 1, None)] * 30 + [
        report(None, None, 2, n) for n in (4, 4, 5)
    ]
    tables = {
        "daily_reports": reports,
        "report_revisions": [
            report(f"Town, {state}", "Aland", 1, hour=9) for state in states
        ],
        "stored_documents": [
            row for state in states for row in make_daily_series(state, "Aland", [1, 5])
        ],
    }
    return write_warehouse(tmp_path, tables)


@pytest.fixture
def plans_run_by(spark, warehouse, configure):
    """Return a function that checks a query against its SQL and collects all executed plans."""
    configure({"spark.sql.ui.explainMode": "simple"})
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    def run_and_collect_plans(query_name: str) -> str:
        spark.range(1).collect()
        baseline_execution_id = next(iter_executions_newest_first()).executionId()
        result = QUERIES[query_name].run(spark, warehouse).toArrow()
        assert_same_table(result, run_sql(QUERIES[query_name].sql, warehouse))
        plans = []
        for execution in iter_executions_newest_first():
            if execution.executionId() <= baseline_execution_id:
                break
            plans.append(execution.physicalPlanDescription())
        return "\n".join(plans)

    return run_and_collect_plans


def get_max_shuffle_partitions(plans: str, *keys: str) -> int:
    """Return the largest explicit partition count of a shuffle on exactly these keys, or 0."""
    keys_pattern = "".join(rf"{key}#\d+, " for key in keys)
    partition_counts = re.findall(
        rf"hashpartitioning\({keys_pattern}(\d+)\), REPARTITION_BY_NUM", plans
    )
    return max(map(int, partition_counts), default=0)


def test_stream_deduplication_does_not_use_state_store(plans_run_by, cores):
    plans = plans_run_by("stream_distinct_reports")
    assert "StateStore" not in plans
    assert get_max_shuffle_partitions(plans, "province_state", "country_region") > cores


def test_batch_merges_into_stored_documents_without_full_outer_join(
    plans_run_by, cores, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = plans_run_by("stream_delta_documents")
    assert "FullOuter" not in plans
    assert get_max_shuffle_partitions(plans, "state", "country") > cores


def test_reconciliation_partitions_scale_with_document_count(plans_run_by, cores):
    assert (
        get_max_shuffle_partitions(
            plans_run_by("store_reconciliation"), "state", "country"
        )
        > cores
    )


def test_streaming_totals_partitions_scale_with_stored_rows(plans_run_by, cores):
    assert (
        get_max_shuffle_partitions(
            plans_run_by("stream_daily_totals"), "state", "country"
        )
        > cores
    )


def test_county_aggregation_and_sort_partitions_scale_with_input(plans_run_by, cores):
    plans = plans_run_by("county_daily_deltas")
    assert get_max_shuffle_partitions(plans, "county", "state", "country") > cores
    assert not re.search(
        r"\(county#\d+, state#\d+, country#\d+, \d+\), ENSURE_REQUIREMENTS", plans
    )


@pytest.mark.parametrize("name", ["stream_daily_totals", "stream_file_replacements"])
def test_replay_splits_input_into_batches_without_sorting(plans_run_by, name):
    plans = plans_run_by(name)
    assert "/waiting" in plans and "Sort [batch#" not in plans


def test_source_file_count_partitions_scale_with_input(plans_run_by, cores, tmp_path):
    feeds = [f"feed-{i}" for i in range(12 * cores)]
    places = [(state, country) for state in "ABCD" for country in ("Aland", "Borea")]
    reports = [report(*place, 1, 5, feed=feed) for feed in feeds for place in places]
    revisions = [
        report(state_name, "Aland", 1, 7, feed=feed, hour=9)
        for feed in feeds[1:]
        for state_name in "AB"
    ]
    write_warehouse(tmp_path, {"daily_reports": reports, "report_revisions": revisions})

    plans = plans_run_by("stream_file_replacements")
    assert (
        get_max_shuffle_partitions(plans, "file_path", "received_at", "country") > cores
    )
    assert "count(distinct" not in plans


def test_quality_profile_preaggregates_only_hot_keys(plans_run_by, cores):
    plans = plans_run_by("file_quality_profile")
    assert get_max_shuffle_partitions(plans, "province_state", "country_region") > cores
    assert "Filter (xxhash64(province_state" in plans


def test_duplicate_audit_scales_partitions_and_isolates_hot_keys(plans_run_by, cores):
    plans = plans_run_by("duplicate_report_audit")
    assert get_max_shuffle_partitions(plans, "province_state", "country_region") > cores
    assert "Filter (xxhash64(province_state" in plans
