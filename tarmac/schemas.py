"""Column groups and table schemas.

All timestamps are ``timestamp_ntz`` values in UTC, so results do not depend on the session time
zone.
"""

# Required columns in every source file. All are ingested as strings.
REPORT_COLUMNS = (
    "flight_id",
    "origin",
    "dest",
    "scheduled_dep",
    "actual_dep",
    "delay_min",
    "status",
    "pax_count",
)

# Flight attributes in a report after type casting.
FLIGHT_FIELDS = (
    "origin",
    "dest",
    "scheduled_dep_ts",
    "actual_dep_ts",
    "delay_min",
    "status",
    "pax_count",
)

KEY_COLUMNS = ("flight_id", "origin", "dest")
TYPED_COLUMNS = ("flight_id", *FLIGHT_FIELDS, "source_file")
SILVER_COLUMNS = (*TYPED_COLUMNS, "bronze_loaded_at", "silver_loaded_at")
LOAD_TIMESTAMP_COLUMNS = ("bronze_loaded_at", "silver_loaded_at", "gold_loaded_at")

ROUTE_KEY = ("origin", "dest")
ROUTE_DAY_KEY = ("flight_date", *ROUTE_KEY)
ROUTE_HOUR_KEY = ("flight_date", "scheduled_dep_hour", *ROUTE_KEY)

REPORT_SCHEMA = ", ".join(f"{name} string" for name in REPORT_COLUMNS)
FEED_SCHEMA = f"{REPORT_SCHEMA}, source_file string, delivered_at timestamp_ntz"
BRONZE_SCHEMA = f"{REPORT_SCHEMA}, source_file string, bronze_loaded_at timestamp_ntz"
SILVER_SCHEMA = (
    "flight_id string, origin string, dest string, scheduled_dep_ts timestamp_ntz, "
    "actual_dep_ts timestamp_ntz, delay_min int, status string, pax_count int, "
    "source_file string, bronze_loaded_at timestamp_ntz, silver_loaded_at timestamp_ntz"
)
DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, content string"
)
QUALITY_LOG_SCHEMA = (
    "run_id string, stage string, check_name string, check_value double, threshold double, "
    "passed boolean, severity string, details string, checked_at timestamp_ntz"
)
SETTINGS_DOCUMENT_SCHEMA = "config_id bigint, config_name string, document string"
REPORT_FILTER_SCHEMA = (
    "filter_id bigint, route string, search_text string, origin string, "
    "date_from date, date_to date"
)
