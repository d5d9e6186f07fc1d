"""Geographic queries: location name matching, grid aggregation and outbreak regions."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import identity, maps
from panelkit.plans import sql_parts as sql
from panelkit.plans.inputs import (
    read_clean_reports,
    read_feed_records,
    read_raw_reports,
)


def alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alias table candidates: state names in the same country with edit distance at most 1."""
    return identity.find_similar_states(read_clean_reports(spark, data_dir))


# DuckDB's levenshtein operates on bytes, so check the edit distance explicitly on code points.
ALIAS_CANDIDATES_SQL = f"""
WITH {sql.CLEAN_CTES},
places AS (
    SELECT country, state, count(*) AS n, translate(
        trim(state, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM clean GROUP BY ALL),
shortened AS (
    SELECT *, list_transform(range(length(name)), lambda i: left(name, i) || substr(name, i + 2))
        AS less_one
    FROM places)
SELECT country, a.state AS state_a, b.state AS state_b, (a.name <> b.name)::INT AS edits,
    a.n AS rows_a, b.n AS rows_b
FROM shortened a JOIN shortened b USING (country)
WHERE a.state < b.state AND (
    a.name = b.name OR list_contains(a.less_one, b.name) OR list_contains(b.less_one, a.name)
    OR list_bool_or(list_transform(list_zip(a.less_one, b.less_one), lambda p: p[1] = p[2])))
"""


def place_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw location names by shared coordinates and map each to its canonical spelling."""
    return identity.cluster_spellings(read_raw_reports(spark, data_dir))


PLACE_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE
named AS (
    SELECT * REPLACE (coalesce(province_state, '') AS province_state)
    FROM daily_reports WHERE country_region IS NOT NULL),
spellings AS (
    SELECT country_region, province_state, count(*) AS report_rows,
        row_number() OVER (ORDER BY count(*) DESC, country_region, province_state) AS node
    FROM named GROUP BY country_region, province_state),
visits AS (
    SELECT DISTINCT node, latitude, longitude
    FROM named JOIN spellings USING (country_region, province_state) WHERE {sql.VALID_COORDINATES}),
links AS (
    SELECT DISTINCT a.node AS here, b.node AS there
    FROM visits a JOIN visits b USING (latitude, longitude)),
reach(node, here) AS (
    SELECT node, node FROM spellings
    UNION
    SELECT node, there FROM reach JOIN links USING (here)),
clusters AS (SELECT node, min(here) AS main, count(*) AS cluster_size FROM reach GROUP BY node)
SELECT s.country_region, s.province_state, s.report_rows, m.country_region AS main_country,
    m.province_state AS main_state, cluster_size
FROM spellings s JOIN clusters USING (node) JOIN spellings m ON m.node = main
"""


def map_grid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reports by date and one-degree grid cell for mapping the spread."""
    return maps.aggregate_by_grid_cell(read_raw_reports(spark, data_dir))


MAP_GRID_TOTALS_SQL = f"""
SELECT {sql.FILE_DATE} AS record_date, {sql.GRID_CELL}, count(*) AS report_rows,
    sum(coalesce(COLUMNS('^(confirmed|deaths|recovered)$'), 0))::BIGINT
FROM daily_reports WHERE record_date IS NOT NULL AND {sql.VALID_COORDINATES} GROUP BY ALL
"""


def outbreak_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent grid cells with at least 50 new cases in a week into regions, ignoring borders."""
    return maps.find_hotspot_regions(read_feed_records(spark, data_dir))


OUTBREAK_REGIONS_SQL = f"""
WITH RECURSIVE {sql.RECORDS_CTE},
hot AS (
    SELECT *, row_number() OVER (ORDER BY week_start, cell_lat, cell_lon) AS node
    FROM (
        SELECT week_start, {sql.GRID_CELL}, sum(new_cases) AS cell_cases
        FROM dated WHERE {sql.VALID_COORDINATES} AND latitude <> 0 AND longitude <> 0 GROUP BY ALL)
    WHERE cell_cases >= 50),
links AS (
    SELECT a.node AS here, b.node AS there FROM hot a JOIN hot b USING (week_start)
    WHERE abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) IN (0, 1, 359)),
reach(node, here) AS (
    SELECT node, node FROM hot
    UNION
    SELECT node, there FROM reach JOIN links USING (here))
SELECT c.week_start, c.cell_lat, c.cell_lon, c.cell_cases,
    arg_min(r.cell_lat, here) AS region_lat, arg_min(r.cell_lon, here) AS region_lon,
    count(*) AS region_cells, sum(r.cell_cases) AS region_cases
FROM hot c JOIN reach USING (node) JOIN hot r ON r.node = here GROUP BY ALL
"""
