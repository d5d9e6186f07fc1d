"""Estimate the lag in days between cases and deaths for each country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.columns import DATE

# Correlations closer than this count as a tie, which goes to the shorter lag.
_TIE_TOLERANCE = 1e-9


def estimate_death_lags(
    documents: DataFrame, max_lag: int = 21, min_pairs: int = 28
) -> DataFrame:
    """Return the lag per country at which daily deaths correlate best with earlier daily cases.

    Decreases and jumps from zero are excluded, since they usually mark the ends of a reporting gap.
    """
    valid_reports = documents.filter(
        (F.col("new_confirmed") >= 0)
        & (F.col("new_deaths") >= 0)
        & (F.col("total_confirmed") > F.col("new_confirmed"))
    )
    daily_counts = valid_reports.groupBy("country", DATE).agg(
        F.sum("new_confirmed").alias("cases"), F.sum("new_deaths").alias("deaths")
    )

    lag_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date(DATE))
        .rangeBetween(-max_lag, 0)
    )
    lagged_cases = F.collect_list(
        F.struct(F.col(DATE).alias("case_date"), "cases")
    ).over(lag_window)
    pairs = (
        daily_counts.withColumn("earlier", lagged_cases)
        .drop("cases")
        .select("*", F.inline("earlier"))
    )

    stddev_product = F.stddev_pop("cases") * F.stddev_pop("deaths")
    lag_stats = pairs.groupBy(
        "country", F.datediff(DATE, "case_date").alias("lag_days")
    ).agg(
        F.count("*").alias("pairs"),
        F.try_divide(F.covar_pop("cases", "deaths"), stddev_product).alias(
            "correlation"
        ),
        F.try_divide(F.sum("deaths"), F.sum("cases")).alias("deaths_per_case"),
        ((F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))).alias(
            "varies"
        ),
    )
    lag_stats = lag_stats.filter(F.col("varies") & (F.col("pairs") >= min_pairs)).drop(
        "varies"
    )

    scored = lag_stats.withColumn(
        "best", F.max("correlation").over(Window.partitionBy("country"))
    )
    best_lags = scored.filter(F.col("correlation") >= F.col("best") - _TIE_TOLERANCE)
    return best_lags.groupBy("country").agg(
        *[
            F.min_by(name, "lag_days").alias(name)
            for name in lag_stats.columns
            if name != "country"
        ]
    )
