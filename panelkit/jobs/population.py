"""Publish the census file as a dimension table keyed by state name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.population import build_state_dimension
from panelkit.sinks.folders import check_no_path_overlap, save_table
from panelkit.sources.csv_tables import read_census
from panelkit.storage.scratch import materialize


def load_population(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite ``target`` with the state dimension from the census CSV and return the table."""
    check_no_path_overlap(spark, source, target)
    dimension = materialize(build_state_dimension(read_census(spark, source)))
    return publish_dimension(dimension, "area_name", target)


def publish_dimension(dimension: DataFrame, key: str, target: str) -> DataFrame:
    """Overwrite the table, or raise if there are duplicate keys, which would cause join fan-out."""
    duplicate = dimension.groupBy(key).count().filter(F.col("count") > 1).first()
    if duplicate is not None:
        raise ValueError(f"{key} {duplicate[key]!r} occurs {duplicate['count']} times")
    return save_table(dimension, target)
