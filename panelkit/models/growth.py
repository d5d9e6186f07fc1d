"""Estimate recent exponential growth for each location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.columns import DATE, LOCATION_KEY
from panelkit.operators.series import filter_positive_totals


def fit_growth(
    documents: DataFrame, window_days: int = 14, min_days: int = 5
) -> DataFrame:
    """Fit a log-linear trend to each location's totals over the table's last ``window_days``.

    ``daily_factor`` is the daily growth multiplier, and ``fitted_total`` is the fitted value on the
    table's latest date.
    """
    # Compare directly with the scalar subquery so that the filter is pushed down to the scan.
    cutoff_date = documents.agg(F.date_sub(F.max(DATE), window_days)).scalar()
    recent = filter_positive_totals(documents).filter(F.col(DATE) > cutoff_date)
    observations = recent.withColumn("day", F.datediff(DATE, cutoff_date) - window_days)
    log_total = F.log("total_confirmed")
    fits = observations.groupBy(*LOCATION_KEY).agg(
        F.count("*").alias("days_used"),
        F.exp(F.regr_slope(log_total, "day")).alias("daily_factor"),
        F.exp(F.regr_intercept(log_total, "day")).alias("fitted_total"),
    )
    return fits.filter(F.col("days_used") >= min_days)
