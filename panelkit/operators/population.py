"""Census dimension table and population-based metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.numbers import percent_label, percent_of
from panelkit.storage.scratch import prepare_lookup

# The census summary level of a state. National totals have level 010.
STATE_LEVEL = "040"


def select_census_states(census: DataFrame) -> DataFrame:
    """Select state-level census rows with readable column names, without deduplicating states."""
    return census.filter(F.col("sumlev") == STATE_LEVEL).select(
        "area_name",
        "state_code",
        "region_code",
        "division_code",
        F.col("popestimate2019").alias("population"),
        F.col("popest18plus2019").alias("adult_population"),
        F.col("pcnt_popest18plus").alias("adult_percent"),
    )


def build_state_dimension(census: DataFrame) -> DataFrame:
    """Deduplicate states by name, preferring the largest population, then the lowest state code."""
    states = select_census_states(census)
    attributes = F.struct(*[name for name in states.columns if name != "area_name"])
    sort_key = F.struct(
        F.isnull("population"), F.bitwise_not("population"), "state_code"
    )
    deduplicated = states.groupBy("area_name").agg(
        F.min_by(attributes, sort_key).alias("best"), F.count("*").alias("source_rows")
    )
    return deduplicated.select("area_name", "best.*", "source_rows")


def get_state_populations(census: DataFrame) -> DataFrame:
    """Return a lookup of ``state`` and ``population`` with one row per state."""
    states = select_census_states(census).groupBy(F.col("area_name").alias("state"))
    return states.agg(F.max("population").alias("population"))


def with_population(
    df: DataFrame, populations: DataFrame, key: str = "state"
) -> DataFrame:
    """Left-join ``population`` from a lookup with one row per ``key``; null for unmatched rows."""
    return df.join(prepare_lookup(populations), key, "left").select(
        *df.columns, "population"
    )


def with_population_share(
    df: DataFrame, count_col: str = "total_confirmed"
) -> DataFrame:
    """Add ``population_percent`` for ``count_col`` and its dashboard label, ``percent_label``."""
    percent = percent_of(F.col(count_col), F.col("population"))
    label = percent_label(percent)
    return df.withColumns({"population_percent": percent, "percent_label": label})
