"""Tests for model fits and forecasts against brute force, known curves and holdout data."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.models.death_lag import estimate_death_lags
from panelkit.models.forecast import forecast_errors, forecast_week
from panelkit.models.growth import fit_growth
from panelkit.models.monotone import repair_totals
from panelkit.models.shapes import cluster_shapes
from panelkit.models.waves import START_RATES, fit_waves
from panelkit.sources.warehouse import read_table
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.warehouses import INT_MAX, day, create_table_df, make_daily_series


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "stored_documents")


@pytest.fixture(scope="module")
def sample_levels(sample) -> pd.DataFrame:
    """Return the running maximum of each place's total, with one column per calendar day."""
    totals_pdf = sample.toArrow().to_pandas(date_as_object=False)
    wide_pdf = totals_pdf.pivot(
        index=["state", "country"], columns="record_date", values="total_confirmed"
    )
    dates = pd.date_range(wide_pdf.columns.min(), wide_pdf.columns.max())
    return wide_pdf.reindex(columns=dates).fillna(0).clip(lower=0).cummax(axis=1)


@pytest.fixture(scope="module")
def documents(spark):
    def build_documents(totals_by_state: dict):
        rows = [
            row
            for state, totals in totals_by_state.items()
            for row in make_daily_series(state, "Aland", totals)
        ]
        return create_table_df(
            spark, "stored_documents", Random(0).sample(rows, len(rows))
        )

    return build_documents


def logistic(days, final_size, rate, midpoint):
    return final_size * np.exp(-np.logaddexp(0, -rate * (days - midpoint)))


def test_repair_totals_matches_brute_force_isotonic_regression(documents):
    rng = Random(3)
    choices = [None, 0, -1, INT_MAX - 1, *range(1, 30)]
    totals_by_state = {
        f"random {size}": rng.choices(choices, k=size) for size in range(1, 40)
    }
    totals_by_state |= {"rising": [1, 1, 2, 9], "falling": [9, 5, 1], "silent": [0, 0]}

    expected = []
    for state, totals in totals_by_state.items():
        valid_points = [
            (day(n), total) for n, total in enumerate(totals, 1) if (total or 0) > 0
        ]
        fitted = brute_force.isotonic_regression([total for _, total in valid_points])
        for point, value, previous in zip(valid_points, fitted, [0, *fitted]):
            expected.append((state, "Aland", *point, value, value - previous))
    assert_same_rows(repair_totals(documents(totals_by_state)), expected)


def test_fit_growth_on_known_series(documents):
    totals_by_state = {
        "doubling": [3, 6, None, 24, 48, 96, 0],
        "flat": [7] * 7,
        "short": [1, 2, 3, 4],
    }
    fits_df = fit_growth(documents(totals_by_state)).drop("country")
    assert_same_rows(fits_df, [("doubling", 5, 2.0, 192.0), ("flat", 7, 1.0, 7.0)])


def test_wave_fit_recovers_parameters_independently_of_other_series(documents):
    wave = {"wave": [int(total) for total in logistic(np.arange(70), 1e6, 0.17, 38.4)]}
    single_fit = fit_waves(documents(wave)).first()
    parameters = (single_fit.final_size, single_fit.rate, single_fit.midpoint_day)
    assert parameters == pytest.approx((1e6, 0.17, 38.4), rel=1e-4)
    batch_fits = fit_waves(
        documents({**wave, "line": range(1, 99), "short": range(21)})
    ).collect()
    assert single_fit in batch_fits and len(batch_fits) == 2


def test_wave_fit_rmse_is_no_worse_than_grid_search(documents, sample):
    edge_cases = {
        "flat": [5] * 21,
        "falling": range(60, 0, -2),
        "last-day jump": [1] * 25 + [INT_MAX],
        "years apart": [*range(1, 15), *[None] * 1500, 0, *range(900, 915)],
    }
    input_df = sample.where("country < 'G'").unionByName(documents(edge_cases))
    place_groups = (
        input_df.where("total_confirmed > 0")
        .toArrow()
        .to_pandas()
        .groupby(["state", "country"])
    )
    fits = fit_waves(input_df).collect()
    assert len(fits) == (place_groups.size() >= 21).sum()

    for fit in fits:
        place_pdf = place_groups.get_group((fit.state, fit.country))
        days = np.array(
            [(date - fit.first_date).days for date in place_pdf.record_date]
        )
        totals = place_pdf.total_confirmed.to_numpy(float)
        assert (days.min(), len(days)) == (0, fit.days_used)
        assert 0 < fit.final_size < np.inf and fit.rate > 0

        fitted_curve = logistic(days, fit.final_size, fit.rate, fit.midpoint_day)
        assert fit.rmse == pytest.approx(
            np.sqrt(np.mean((fitted_curve - totals) ** 2)), abs=1e-6
        )
        midpoints = np.arange(days.max() + 1)[:, None]
        unit_curves = np.vstack(
            [logistic(days, 1, rate, midpoints) for rate in START_RATES]
        )
        grid_curves = (
            unit_curves * (unit_curves @ totals / (unit_curves**2).sum(axis=1))[:, None]
        )
        assert fit.rmse <= np.sqrt(((grid_curves - totals) ** 2).mean(axis=1)).min() * (
            1 + 1e-9
        )


def test_estimate_death_lags_recovers_known_lag(spark):
    cases = Random(5).choices(range(10, 500, 10), k=60)

    def make_rows(country: str, deaths: list[int]) -> list[dict]:
        rows = make_daily_series("Avon", country, [10**6] * 60)
        daily_values = zip(rows, cases, deaths)
        return [
            {**row, "new_confirmed": n_cases, "new_deaths": n_deaths}
            for row, n_cases, n_deaths in daily_values
        ]

    lagged_deaths = [0] * 9 + [n // 10 for n in cases]
    rows = (
        make_rows("Aland", lagged_deaths)
        + make_rows("Flat", [1] * 60)
        + make_rows("Brief", lagged_deaths[:27])
    )
    lags_df = estimate_death_lags(create_table_df(spark, "stored_documents", rows))
    assert_same_rows(lags_df, [("Aland", 9, 51, 1.0, 0.1)])


def test_forecast_outperforms_baseline_on_holdout_week(sample, sample_levels):
    forecasts_df = forecast_week(sample)
    errors = forecast_errors(forecasts_df)
    assert errors.places >= 200 and errors.model < 0.9 * errors.baseline

    for row in forecasts_df.collect():
        prior_week_level, cutoff_level, final_level = sample_levels.loc[
            row.state, row.country
        ].iloc[[-15, -8, -1]]
        assert row.cutoff_date == sample_levels.columns[-8].date()
        assert (row.baseline_new, row.actual_new) == (
            cutoff_level - prior_week_level,
            final_level - cutoff_level,
        )
        assert 0 <= row.predicted_new < np.inf


def test_counts_after_cutoff_do_not_leak_into_forecast(sample, sample_levels):
    is_after_cutoff = F.col("record_date") > sample_levels.columns[-8].date()
    perturbed_total = F.when(is_after_cutoff, F.hash("state", "record_date")).otherwise(
        F.col("total_confirmed")
    )
    perturbed_df = sample.withColumn("total_confirmed", perturbed_total).repartition(5)
    expected, actual = (
        to_sorted_rows(forecast_week(df).drop("actual_new"))
        for df in (sample, perturbed_df)
    )
    assert expected == actual


def test_earliest_weeks_affect_forecast(documents):
    def run_forecast(initial_total):
        totals_by_state = {f"{n} a day": range(n, 60 * n, n) for n in range(1, 9)}
        forecasts_df = forecast_week(
            documents(totals_by_state | {"retired": [initial_total] * 11 + [900]})
        )
        return to_sorted_rows(forecasts_df.select("state", "predicted_new"))

    assert run_forecast(1) != run_forecast(800)


def test_cluster_shapes_raises_when_not_converged(sample, monkeypatch):
    monkeypatch.setattr("panelkit.models.shapes.MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_shapes(sample)


def test_forecast_falls_back_to_baseline_without_history(documents):
    totals_by_state = {
        "new": [4, 9, 0, 0, 0, 0, 0, 0, 12],
        "retired": [4, 9],
        "later": [0, -3, *[5] * 7],
    }
    assert_same_rows(
        forecast_week(documents(totals_by_state)), [("new", "Aland", day(2), 9, 3, 9.0)]
    )


def test_forecast_without_holdout_predicts_next_week(documents):
    linear_df = documents({f"{n} a day": range(n, 60 * n, n) for n in range(1, 9)})
    assert_same_rows(
        forecast_week(linear_df, holdout_days=0).select(
            "cutoff_date", "actual_new", "predicted_new"
        ),
        [(day(59), None, 7.0 * n) for n in range(1, 9)],
    )


def test_forecast_handles_identical_features_with_different_labels(documents):
    totals_by_state = {f"gains {n}": [5, *[5 + n] * 14] for n in (0, 3, 99)}
    forecasts = forecast_week(documents(totals_by_state)).collect()
    assert [0 <= row.predicted_new < np.inf for row in forecasts] == [True] * 3


def test_clusters_are_compact_and_deterministic(sample, sample_levels):
    eligible_pdf = sample_levels[sample_levels.iloc[:, -1] >= 100]
    features = (
        eligible_pdf.iloc[:, -8:-86:-7].to_numpy()
        / eligible_pdf.iloc[:, -1:].to_numpy()
    )
    result_df = cluster_shapes(sample)
    result_pdf = (
        result_df.toArrow().to_pandas().set_index(["state", "country"]).sort_index()
    )
    assert result_pdf.final_level.equals(eligible_pdf.iloc[:, -1].astype("int64"))

    centroids = np.array(
        [
            features[result_pdf.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(5)
        ]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(result_pdf)), result_pdf.cluster_no]
    assert result_pdf.distance.to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == result_pdf.cluster_no) >= 0.95
    assert np.all(np.diff(centroids.sum(axis=1)) < 0)

    quintiles = np.array_split(features[np.argsort(features.sum(axis=1))], 5)
    quintile_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum() for quintile in quintiles
    )
    assert (result_pdf.distance**2).sum() <= quintile_inertia
    assert_same_rows(cluster_shapes(sample.repartition(7)), result_df)


def test_clustering_handles_fewer_distinct_shapes_than_clusters(documents):
    totals_by_state = {
        "early": [200] * 9,
        "twin": [400] * 9,
        "late": [-1] * 8 + [100],
        "small": [99] * 9,
    }
    assert_same_rows(
        cluster_shapes(documents(totals_by_state)).drop("country"),
        [("early", 200, 0, 0.0), ("twin", 400, 0, 0.0), ("late", 100, 1, 0.0)],
    )
