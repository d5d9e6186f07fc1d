"""Tests that compare sketches and samples against exact results."""

from collections import Counter, defaultdict
from math import ceil
from random import Random

from panelkit.operators import estimates
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.warehouses import day, create_table_df, report, make_daily_series


def test_merged_sketches_estimate_distinct_places(spark):
    large_country_rows = [
        report(f"Town {n}", "Aland", 1 + 7 * (n >= 30_000)) for n in range(40_000)
    ]
    # Null and empty states count as distinct places; rows without a country or date are excluded.
    small_country_rows = [
        report(state, "Borea", n) for state in (None, "", "Town 1") for n in (1, 7, 8)
    ]
    excluded_rows = [
        report("Town", None, 1),
        report("Town", "Borea", 1, file_path="notes.csv"),
    ]
    batch_dfs = [
        create_table_df(spark, "daily_reports", rows)
        for rows in (
            large_country_rows + small_country_rows + excluded_rows,
            large_country_rows[:20_000],
        )
    ]
    sketches_df = estimates.build_place_sketches(batch_dfs[0]).union(
        estimates.build_place_sketches(batch_dfs[1])
    )

    expected = {
        ("country_week", "Aland", day(1)): (50_000, 30_000),
        ("country_week", "Aland", day(8)): (10_000, 10_000),
        ("country_week", "Borea", day(1)): (6, 3),
        ("country_week", "Borea", day(8)): (3, 3),
        ("country", "Aland", None): (60_000, 40_000),
        ("country", "Borea", None): (9, 3),
        ("week", None, day(1)): (50_006, 30_003),
        ("week", None, day(8)): (10_003, 10_003),
        ("all", None, None): (60_009, 40_003),
    }
    actual = {
        row[:3]: row[3:]
        for row in to_sorted_rows(estimates.estimate_distinct_places(sketches_df))
    }
    assert actual.keys() == expected.keys()
    for key, (row_count, distinct_count) in expected.items():
        assert actual[key][0] == row_count
        assert abs(actual[key][1] - distinct_count) <= 0.03 * distinct_count


def test_quantiles_are_observed_values_within_rank_error_bound(spark):
    rng = Random(2)
    totals = [int(rng.paretovariate(1) * 9) for _ in range(30_000)]
    rows = [
        make_daily_series(f"Town {n}", "Aland", [total])[0]
        for n, total in enumerate(totals)
    ]
    rows += make_daily_series("Alone", "Aland", [None, 9, 4, 0])
    increments_by_date = defaultdict(list)
    for row in rows:
        if row["total_confirmed"] > 0:
            increments_by_date[row["record_date"]].append(row["new_confirmed"])

    actual = estimates.estimate_increment_quantiles(
        create_table_df(spark, "stored_documents", rows)
    ).collect()
    assert {row.record_date for row in actual} == increments_by_date.keys()
    for row in actual:
        values = sorted(increments_by_date[row.record_date])
        assert (row.places, row.max_new) == (len(values), values[-1])
        for name, quantile in estimates.QUANTILES.items():
            ranks = [rank for rank, value in enumerate(values, 1) if value == row[name]]
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= len(values) / 1000 + 1


def test_stratified_sample_selects_complete_series_with_exact_quotas(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stratum_sizes = {"": 1, "Twenty": 20, "Twenty-one": 21, "Large": 2000}
    all_places = [
        (str(n), country)
        for country, size in stratum_sizes.items()
        for n in range(size)
    ]
    rows = [row for place in all_places for row in make_daily_series(*place, [1, 0, 3])]
    docs_df = create_table_df(spark, "stored_documents", rows)
    sample_df = estimates.sample_series(docs_df)

    rows_per_place = Counter(
        (row.country, row.weight, int(row.state)) for row in sample_df.collect()
    )
    assert set(rows_per_place.values()) == {3}
    quotas = {
        (country, size / ceil(size / 20)): ceil(size / 20)
        for country, size in stratum_sizes.items()
    }
    assert Counter(place[:2] for place in rows_per_place) == quotas
    assert (
        30
        <= sum(
            state_id < 1000
            for country, _, state_id in rows_per_place
            if country == "Large"
        )
        <= 70
    )

    assert_same_rows(estimates.sample_series(docs_df.repartition(3)), sample_df)
    assert to_sorted_rows(estimates.sample_series(docs_df, seed=43)) != to_sorted_rows(
        sample_df
    )
