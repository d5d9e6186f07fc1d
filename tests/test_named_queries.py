"""Tests comparing each named query to its DuckDB reference SQL on sample data plus edge cases."""

import re

import pytest

from panelkit.plans.catalog import discover_queries
from tests.comparing import assert_same_table, run_sql

QUERIES = discover_queries()
QUERIES_WITH_64_BIT_IDS = {
    "bulk_document_export",
    "document_publish_job",
    "keyed_document_sink",
    "snapshot_job",
}
ORDERED_QUERIES = {
    "dashboard_listing_job",
    "latest_top_table",
    "panel_sort",
    "preview_rows",
}


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(spark, awkward_dir, name):
    result_df = QUERIES[name].run(spark, awkward_dir)
    actual = result_df.toArrow()

    if name in QUERIES_WITH_64_BIT_IDS:
        assert len(actual["id"].drop_null().unique()) == len(actual)
        actual = actual.drop_columns("id")
    if name in ORDERED_QUERIES:
        assert actual[0].to_pylist() == list(range(1, len(actual) + 1))
    assert len(actual) > 0
    assert_same_table(actual, run_sql(QUERIES[name].sql, awkward_dir))

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name].run(spark, empty_dir).collect() == []
