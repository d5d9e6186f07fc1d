"""Data quality checks on raw files: schema, timeliness, completeness and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.columns import DATE, MEASURES, RAW_LOCATION_COLUMNS
from panelkit.functions.numbers import INTEGER, PLAIN_DECIMAL, sum_or_zero
from panelkit.functions.paths import file_folder
from panelkit.functions.text import csv_cells, matches, strip_bom
from panelkit.functions.update_times import parse_update_time
from panelkit.operators.axis import densify_over_axis
from panelkit.operators.cleanse import with_file_date, with_reject_reason
from panelkit.operators.grouping import aggregate_within_partitions
from panelkit.operators.revisions import DELIVERY_KEYS
from panelkit.sources.line_archive import filter_csv_lines
from panelkit.sources.report_files import REPORT_HEADER
from panelkit.storage.scratch import prepare_lookup, materialize

# Ordered from narrowest to widest; each type accepts all values of the preceding types.
CELL_TYPES = ("empty", "integer", "decimal", "text")


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer column types for each archived file and check each column is in its expected position.

    Unlike Spark's schema inference, which merges all files into one schema, this returns one per file.
    """
    lines = filter_csv_lines(lines)
    header_positions = lines.groupBy("file_path").agg(
        F.min("line_no").alias("header_no")
    )
    is_header = F.col("line_no") == F.col("header_no")
    text, cell = F.col("line_text"), F.col("cell")
    cell_array = csv_cells(F.when(is_header, strip_bom(text)).otherwise(text))
    cells = lines.join(prepare_lookup(header_positions), "file_path").select(
        "file_path",
        "line_no",
        "header_no",
        F.posexplode(cell_array).alias("index", "cell"),
    )

    type_index = (
        F.when(is_header | (cell == ""), 0)
        .when(matches(cell, INTEGER), 1)
        .when(matches(cell, PLAIN_DECIMAL), 2)
        .otherwise(3)
    )
    # Use the column name as a grouping key first: aggregating strings would make Spark sort all cells.
    type_counts = cells.groupBy(
        "file_path",
        "index",
        F.when(is_header, cell).alias("column_name"),
        type_index.alias("width"),
    ).count()
    column_stats = type_counts.groupBy("file_path", "index").agg(
        F.max("column_name").alias("column_name"),
        F.max("width").alias("width"),
        sum_or_zero(F.when(F.col("width") > 0, F.col("count"))).alias("filled_cells"),
    )

    expected_name = F.get(F.lit(list(REPORT_HEADER)), "index")
    return column_stats.dropna(subset="column_name").select(
        "file_path",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        F.get(F.lit(list(CELL_TYPES)), "width").alias("inferred_type"),
        "filled_cells",
        expected_name.eqNullSafe(F.col("column_name")).alias("as_expected"),
    )


def profile_files(reports: DataFrame) -> DataFrame:
    """Count the total, rejected, incomplete and duplicate rows in each file."""

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    deduplicated = aggregate_within_partitions(
        reports, RAW_LOCATION_COLUMNS, count_occurrences
    )

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("copies")))

    return (
        with_reject_reason(deduplicated)
        .groupBy("file_path", DATE)
        .agg(
            F.sum("copies").alias("report_rows"),
            count_rows_where(F.isnotnull("reason")).alias("rejected_rows"),
            count_rows_where(F.isnull("province_state")).alias("no_state_rows"),
            count_rows_where(F.greatest(*map(F.isnull, MEASURES))).alias(
                "null_count_rows"
            ),
            count_rows_where(F.least(*MEASURES) < 0).alias("negative_count_rows"),
            count_rows_where(F.isnull("latitude") | F.isnull("longitude")).alias(
                "no_point_rows"
            ),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
    )


def build_delivery_calendar(reports: DataFrame) -> DataFrame:
    """Return the delivery count and status (on time, late or missing) per feed and calendar day.

    A file is on time if it first arrives by the end of the day after its date.
    """
    deliveries = with_file_date(reports.select(*DELIVERY_KEYS).distinct()).dropna(
        subset=DATE
    )
    daily_deliveries = materialize(
        deliveries.groupBy(file_folder(F.col("file_path")).alias("feed"), DATE).agg(
            F.count_distinct("received_at").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    calendar = daily_deliveries.agg(F.sequence(F.min(DATE), F.max(DATE))).scalar()
    delay_days = F.datediff(F.col("first_received_at").cast("date"), DATE)
    timeliness = F.when(delay_days <= 1, "on_time").otherwise("late")
    status = F.when(F.col("reported"), timeliness).otherwise("missing")
    densified = densify_over_axis(daily_deliveries, calendar, keys=["feed"]).fillna(
        0, "deliveries"
    )
    return densified.withColumn("status", status).drop("reported")


def find_duplicate_places(reports: DataFrame) -> DataFrame:
    """Find raw locations duplicated within a file, and the overcount caused by summing them."""
    return aggregate_within_partitions(
        reports, RAW_LOCATION_COLUMNS, _aggregate_duplicate_places
    )


def _aggregate_duplicate_places(reports: DataFrame) -> DataFrame:
    group_keys = ("file_path", *RAW_LOCATION_COLUMNS)
    versions = reports.groupBy(*group_keys, "last_update", *MEASURES).count()
    confirmed = F.coalesce("confirmed", F.lit(0)).cast("bigint")
    location_stats = versions.groupBy(*group_keys).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        F.sum(confirmed * F.col("count")).alias("summed_confirmed"),
        F.max(confirmed).alias("greatest_confirmed"),
    )
    excess = F.col("summed_confirmed") - F.col("greatest_confirmed")
    return location_stats.filter(F.col("copies") > 1).withColumn(
        "excess_confirmed", excess
    )


def compute_update_lags(clean_reports: DataFrame) -> DataFrame:
    """Summarize how far row update times lag behind the file date, per country and date."""
    updated_on = parse_update_time(F.col("last_update")).cast("date")
    lag = F.col("lag")
    return (
        clean_reports.withColumn("lag", F.datediff(DATE, updated_on))
        .groupBy("country", DATE)
        .agg(
            F.count("*").alias("report_rows"),
            F.count_if(lag.isNull()).alias("unknown_rows"),
            F.count_if(lag > 0).alias("stale_rows"),
            F.count_if(lag < 0).alias("future_rows"),
            F.max(lag).alias("max_lag_days"),
            sum_or_zero(F.when(lag > 0, F.col("confirmed"))).alias("stale_confirmed"),
        )
    )
