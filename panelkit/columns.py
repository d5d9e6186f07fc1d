"""Column names shared by the whole library."""

DATE = "record_date"
LOCATION_KEY = ("state", "country")
PANEL_KEY = (*LOCATION_KEY, DATE)

MEASURES = ("confirmed", "deaths", "recovered")
TOTALS = tuple(f"total_{measure}" for measure in MEASURES)
INCREMENTS = tuple(f"new_{measure}" for measure in MEASURES)
COUNTS = tuple(name for pair in zip(TOTALS, INCREMENTS) for name in pair)

RAW_LOCATION_COLUMNS = ("province_state", "country_region")
COORDINATE_COLUMNS = ("latitude", "longitude")
REPORT_COLUMNS = (*RAW_LOCATION_COLUMNS, "last_update", *MEASURES, *COORDINATE_COLUMNS)
REJECT_COLUMNS = ("file_path", *REPORT_COLUMNS, "reason")
