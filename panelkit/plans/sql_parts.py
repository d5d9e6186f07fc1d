"""DuckDB SQL expressions and CTEs shared by multiple queries."""

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

COUNT_COLUMNS_SQL = "total_confirmed, new_confirmed, total_deaths, new_deaths, total_recovered, new_recovered"
MEASURE_SUMS_SQL = """
    sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
    sum(recovered)::BIGINT AS recovered"""
REPORT_CELLS = """
    province_state, country_region, last_update, confirmed, deaths, recovered,
    latitude, longitude"""
DOCUMENT_FIELDS = """
    record_date AS recordDate, state, country,
    total_confirmed::BIGINT AS totalConfirmed, new_confirmed::BIGINT AS newConfirmed,
    total_deaths::BIGINT AS totalDeaths, new_deaths::BIGINT AS newDeaths,
    total_recovered::BIGINT AS totalRecovered, new_recovered::BIGINT AS newRecovered"""
EXPORT_FIELDS = """
    state, country, record_date AS recordDate, total_confirmed::BIGINT AS totalConfirmed,
    total_deaths::BIGINT AS totalDeaths, total_recovered::BIGINT AS totalRecovered, id,
    new_confirmed::BIGINT AS newConfirmed, new_deaths::BIGINT AS newDeaths,
    new_recovered::BIGINT AS newRecovered"""

FILE_DATE = r"""
    CASE WHEN NOT ends_with(file_path, '-0000.csv') THEN try_strptime(
        regexp_extract(file_path, '(?:^|/)(\d\d-\d\d-\d{4})\.csv$', 1), '%m-%d-%Y')::DATE END"""
FILE_STEM = r"regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.[^.]*$', '')"

UPDATED_AT = r"""
    CASE
        WHEN regexp_matches(last_update, '^0000|/0000 |[T ]24:') THEN NULL
        WHEN regexp_full_match(last_update, '\d\d?/\d\d?/(\d\d|\d{4}) \d\d?:\d\d?')
            THEN try_strptime(regexp_replace(last_update, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
        WHEN regexp_full_match(
            last_update, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(
                regexp_extract(last_update, '^.{16}(:\d\d(\.\d{1,6})?)?') AS TIMESTAMP)
    END"""

COUNTY = r"""
    regexp_replace(replace(split_part(province_state, ', ', 1), 'County', ''),
                   '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"""
LOOSE_STATE = """
    coalesce(replace(string_split(province_state, ',')[2], ' (From Diamond Princess)', ''),
             province_state)"""
VALID_COORDINATES = """
    (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
     AND NOT (latitude = 0 AND longitude = 0))"""
GRID_CELL = """
    least(floor(latitude), 89)::INT AS cell_lat,
    if(longitude = 180, -180, floor(longitude))::INT AS cell_lon"""

ALL_DELIVERIES = "(FROM daily_reports UNION ALL FROM report_revisions)"
CURRENT_DELIVERIES = f"""
    (FROM {ALL_DELIVERIES} QUALIFY received_at = max(received_at) OVER (PARTITION BY file_path))"""

POPULATIONS_CTE = """
populations AS (
    SELECT area_name AS state, max(popestimate2019) AS population
    FROM census_population WHERE sumlev = '040' GROUP BY ALL)"""


def percent_label_sql(percent_expr: str) -> str:
    """Build SQL that formats a percentage with five decimal places and a percent sign.

    Rounding ties are determined from the number's shortest decimal representation.
    """
    return f"round(({percent_expr})::VARCHAR::DECIMAL(38, 22), 5)::VARCHAR || '%'"


def build_clean_ctes(relation: str) -> str:
    """Build the ``screened``, ``located`` and ``clean`` CTEs over the raw reports in ``relation``.

    ``screened`` adds the record date and the rejection reason.
    """
    return f"""
screened AS (
    SELECT *,
        CASE
            WHEN record_date IS NULL THEN 'no_file_date'
            WHEN province_state IS NOT NULL AND country_region IS NULL THEN 'state_without_country'
            WHEN state_part = '' AND contains(province_state, ',') THEN 'bad_compound_place'
            WHEN last_update IS NOT NULL AND updated_at IS NULL THEN 'bad_update_time'
        END AS reason
    FROM (
        SELECT *, {FILE_DATE} AS record_date, {UPDATED_AT} AS updated_at,
            if(contains(province_state, ','), split_part(province_state, ', ', 2), province_state)
                AS state_part
        FROM {relation})),
located AS (
    SELECT screened.*,
        coalesce(c.canonical_name, country_region, 'None Available') AS country,
        CASE
            WHEN province_state IS NOT NULL THEN coalesce(s.canonical_name, state_part)
            WHEN country_region = 'UK' THEN 'UK'
            ELSE country
        END AS state,
        if(contains(province_state, ','), {COUNTY}, 'None Available') AS county
    FROM screened
    LEFT JOIN country_aliases c ON c.spelling = country_region
    LEFT JOIN state_aliases s ON s.spelling = state_part),
clean AS (
    SELECT * REPLACE (
        coalesce(confirmed, 0) AS confirmed, coalesce(deaths, 0) AS deaths,
        coalesce(recovered, 0) AS recovered)
    FROM located WHERE reason IS NULL)"""


def build_panel_ctes(relation: str, keys: str = "state, country") -> str:
    """Build the CTEs from `build_clean_ctes`, plus ``totals``, ``grid``, ``dense`` and ``deltas``."""
    return f"""{build_clean_ctes(relation)},
totals AS (SELECT {keys}, record_date, {MEASURE_SUMS_SQL}, count(*) AS report_rows FROM clean GROUP BY ALL),
grid AS (
    SELECT {keys}, unnest((SELECT list(DISTINCT record_date) FROM totals)) AS record_date
    FROM (SELECT DISTINCT {keys} FROM totals)),
dense AS (
    SELECT {keys}, record_date, coalesce(confirmed, 0) AS confirmed, coalesce(deaths, 0) AS deaths,
        coalesce(recovered, 0) AS recovered, report_rows IS NOT NULL AS reported
    FROM grid LEFT JOIN totals USING ({keys}, record_date)),
deltas AS (
    SELECT {keys}, record_date,
        confirmed AS total_confirmed, confirmed - lag(confirmed, 1, 0) OVER w AS new_confirmed,
        deaths AS total_deaths, deaths - lag(deaths, 1, 0) OVER w AS new_deaths,
        recovered AS total_recovered, recovered - lag(recovered, 1, 0) OVER w AS new_recovered
    FROM dense WINDOW w AS (PARTITION BY {keys} ORDER BY record_date))"""


CLEAN_CTES = build_clean_ctes("daily_reports")
PANEL_CTES = build_panel_ctes("daily_reports")

# CTEs that parse the archived CSV lines into field arrays, split into ``headers`` and ``data_lines``.
LINES_CTES = r"""
split_lines AS (
    SELECT file_path, line_no, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
        list_transform(
            regexp_extract_all(
                ',' || if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
                ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM report_lines
    WHERE ends_with(file_path, '.csv') AND trim(line_text, ' ') <> ''),
headers AS (SELECT file_path, cells AS names FROM split_lines WHERE is_header),
data_lines AS (
    SELECT file_path, line_no, list_transform(cells, lambda cell: nullif(cell, '')) AS cells
    FROM split_lines WHERE NOT is_header)"""


def parse_number_sql(
    text_expr: str, pattern: str = NUMBER_PATTERN, sql_type: str = "DOUBLE"
) -> str:
    """Build SQL that casts text to a finite number if it fully matches ``pattern``, otherwise null."""
    cast_expr = f"try_cast({text_expr} AS {sql_type})"
    return f"if(regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _parse_count_sql(position: int) -> str:
    return parse_number_sql(f"cells[{position}]", r"[+-]?\d+", "INT")


# ``file_rows`` maps the fields of each archived line to report columns by position.
FILE_ROWS_CTES = f"""{LINES_CTES},
file_rows AS (
    SELECT file_path, cells[1] AS province_state, cells[2] AS country_region,
        cells[3] AS last_update, {_parse_count_sql(4)} AS confirmed, {_parse_count_sql(5)} AS deaths,
        {_parse_count_sql(6)} AS recovered,
        {parse_number_sql("cells[7]")} AS latitude, {parse_number_sql("cells[8]")} AS longitude
    FROM data_lines)"""
FILE_PANEL_CTES = f"{FILE_ROWS_CTES}, {build_panel_ctes('file_rows')}"


def cell_by_header_sql(header_name: str) -> str:
    """Build SQL that looks up a field by header name. Requires ``data_lines`` joined to ``headers``."""
    return f"cells[list_position(names, '{header_name}')]"


def _feed_count_sql(column: str) -> str:
    trimmed_expr = f"trim(coalesce({column}, ''), ' ')"
    return f"if({trimmed_expr} = '', 0, {parse_number_sql(trimmed_expr)})"


def _leading_number_sql(column: str) -> str:
    prefix_expr = f"regexp_extract({column}, '^ *({NUMBER_PATTERN})', 1)"
    return f"coalesce({parse_number_sql(prefix_expr)}, 0)"


# ``records`` parses the dashboard feed into typed columns; ``dated`` keeps rows with a valid date.
FEED_DATE = r"""
    CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d') AND report_date >= '0001'
         THEN try_cast(report_date AS DATE) END"""
RECORDS_CTE = f"""
records AS (
    SELECT {FEED_DATE} AS record_date,
        date_trunc('month', record_date)::DATE AS month_start,
        record_date - dayofweek(record_date)::INT AS week_start,
        coalesce(country_or_region, '') AS country,
        coalesce(province_or_state, '') AS state,
        {_leading_number_sql("latitude")} AS latitude,
        {_leading_number_sql("longitude")} AS longitude,
        {_feed_count_sql("daily_new_cases")} AS new_cases,
        {_feed_count_sql("running_total_cases")} AS total_cases,
        {_feed_count_sql("daily_new_deaths")} AS new_deaths,
        {_feed_count_sql("running_total_deaths")} AS total_deaths,
        {_feed_count_sql("country_population_2018")} AS population
    FROM dashboard_feed),
dated AS (FROM records WHERE record_date IS NOT NULL)"""
