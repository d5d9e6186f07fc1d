"""Forecast next week's new cases per location, using one model trained on all locations."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from panelkit.columns import DATE, LOCATION_KEY
from panelkit.operators.axis import latest_date
from panelkit.operators.series import lagged_running_maxima
from panelkit.storage.scratch import materialize

WEEK = 7
HALF_LIFE_WEEKS = 1.0

# Levels are sampled this many days before the end of each week.
_OFFSETS = (0, 1, 3)
_RIDGE_PENALTY = 0.003
# Partial sums are combined in nondeterministic order; coefficients are stable to this many digits.
_COEFFICIENT_DIGITS = 7
_MAX_LOG_CASES = 40.0


def forecast_week(
    documents: DataFrame,
    holdout_days: int = WEEK,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast the increase in each location's case level over the week after ``cutoff_date``.

    The cutoff is ``holdout_days`` before the latest date, and no later data leaks into the model.
    By default the last week is held out, so ``actual_new`` can be used to evaluate both
    ``predicted_new`` and ``baseline_new``, a naive forecast that repeats the previous week. With
    ``holdout_days=0``, the forecast covers the upcoming week and ``actual_new`` is null.

    The model is a ridge regression on the baseline's log-scale residuals, over all locations and
    weeks before the cutoff. Outbreak dynamics change over time, so sample weights decay with a
    half-life of ``half_life_weeks``. Without training data, the forecast equals the baseline.
    """
    origins = materialize(
        _weekly_origins(documents, holdout_days).filter(_level(0) > 0)
    )
    # A forecast origin only has a label if the location continued reporting after it.
    examples = origins.filter(
        F.col("has_baseline") & (F.col("newest_known_week") < F.col("week"))
    )
    correction = _fit_correction(examples, half_life_weeks)

    cutoff_origins = origins.filter(F.col("week") == 0)
    if holdout_days:
        cutoff_origins = cutoff_origins.filter(F.col("newest_week") < 0)
    log_cases = F.least(
        F.log1p(_level_increase(WEEK, 0)) + correction, F.lit(_MAX_LOG_CASES)
    )
    return cutoff_origins.select(
        *LOCATION_KEY,
        "cutoff_date",
        _level_increase(WEEK, 0).alias("baseline_new"),
        F.when(F.lit(holdout_days >= WEEK), _level_increase(0, -WEEK)).alias(
            "actual_new"
        ),
        F.greatest(F.expm1(log_cases), F.lit(0.0)).alias("predicted_new"),
    )


def forecast_errors(forecasts: DataFrame) -> Row:
    """Return the location count (``places``) and log-scale MAE of ``model`` and ``baseline``."""

    def compute_log_mae(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log1p(prediction_col) - F.log1p("actual_new")))

    return forecasts.agg(
        F.count("*").alias("places"),
        compute_log_mae("predicted_new").alias("model"),
        compute_log_mae("baseline_new").alias("baseline"),
    ).first()


def _weekly_origins(documents: DataFrame, holdout_days: int) -> DataFrame:
    """Return each location's levels around the end of each ``week``, counted back from the cutoff."""
    cutoff = F.date_sub(latest_date(documents), holdout_days)
    age_days = F.datediff(cutoff, DATE)
    week = F.col("week")
    with_week = documents.withColumns(
        {"week": F.floor(age_days / WEEK), "day": F.pmod(age_days, F.lit(WEEK))}
    )
    weekly = with_week.groupBy(*LOCATION_KEY, "week").agg(
        lagged_running_maxima(F.col("day"), _OFFSETS).alias("levels")
    )

    # Weeks without documents are forecast origins too, so forward-fill the gap after each week.
    location_window = Window.partitionBy(*LOCATION_KEY)
    chronological_window = location_window.orderBy(week.desc())
    gap_end = F.nvl(
        F.lead(week).over(chronological_window) + 1, F.least(week, F.lit(0))
    )
    week_ranges = weekly.withColumns(
        {
            "newest_week": F.min(week).over(location_window),
            "newest_known_week": F.min(F.when(week >= 0, week)).over(location_window),
            "weeks": F.sequence(week, gap_end),
        }
    )
    gap_filled = week_ranges.withColumn("week", F.explode("weeks")).drop("weeks")

    def get_closing_level(week_offset: int) -> Column:
        cumulative_window = chronological_window.rowsBetween(
            Window.unboundedPreceding, week_offset
        )
        return F.nvl(F.max(F.col("levels")[0]).over(cumulative_window), F.lit(0))

    levels_by_lag = {
        -WEEK * weeks: get_closing_level(weeks) for weeks in (-3, -2, -1, 1)
    }
    levels_by_lag |= {
        days: F.greatest(F.col("levels")[i], levels_by_lag[WEEK])
        for i, days in enumerate(_OFFSETS)
    }
    level_cols = {f"level_{days}": level for days, level in levels_by_lag.items()}
    # The baseline needs a full week of history, which the first six days of data do not have.
    history_days = F.datediff(cutoff, documents.agg(F.min(DATE)).scalar()) + 1
    metadata_cols = {
        "cutoff_date": cutoff,
        "has_baseline": history_days >= WEEK * (week + 1),
    }
    return gap_filled.withColumns(level_cols | metadata_cols).drop("levels")


def _level(days_before: int) -> Column:
    return F.col(f"level_{days_before}")


def _level_increase(start: int, end: int) -> Column:
    return _level(end) - _level(start)


def _features() -> list[Column]:
    increases = [
        _level_increase(21, 14),
        _level_increase(14, 7),
        _level_increase(7, 0),
        _level_increase(3, 0),
        _level_increase(1, 0),
    ]
    return [F.log1p(value) for value in (*increases, _level(0))]


def _fit_correction(examples: DataFrame, half_life_weeks: float) -> Column:
    latest_week = examples.agg(F.min("week")).first()[0]
    if latest_week is None:
        return F.lit(0.0)
    features = _features()
    residual = F.log1p(_level_increase(0, -WEEK)) - F.log1p(_level_increase(WEEK, 0))
    feature_vector = array_to_vector(F.array(*features))
    sample_weight = F.pow(0.5, (F.col("week") - latest_week) / half_life_weeks).alias(
        "weight"
    )
    training = examples.select(
        feature_vector.alias("features"), residual.alias("label"), sample_weight
    )
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    ).fit(training)
    intercept, *coefficients = (
        round(float(value), _COEFFICIENT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (coef * feature for coef, feature in zip(coefficients, features)),
        F.lit(intercept),
    )
