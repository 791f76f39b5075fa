"""DuckDB reference queries for the full loads."""

from tarmac.queries import layers_sql as layers
from tarmac.queries.layers_sql import STAGE_NO, WITH_DELIVERIES, WITH_FEED, WITH_HISTORY

BRONZE_INGEST = f"""
SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in layers.REQUIRED_COLUMNS)}, source_file
FROM flight_feed"""

BRONZE_INGEST_DELIVERIES = f"{WITH_DELIVERIES} SELECT * FROM delivered"

SILVER_TYPED_ROWS = (
    f"SELECT {layers.RECORD_COLUMNS} FROM {layers.clean_and_cast('flight_feed')}"
)

SILVER_TRANSFORM = f"{WITH_FEED} SELECT * FROM flights"

_SILVER_AGE_MINUTES = "coalesce(epoch(TIMESTAMP '2025-04-01 00:45' - max(silver_loaded_at)) / 60, 'infinity')"
_FRESHNESS_CHECK = layers.check(
    "gold",
    "silver_to_gold_freshness_minutes",
    _SILVER_AGE_MINUTES,
    "flight_history",
    "<",
    60,
)
GOLD_AGGREGATE = f"{WITH_HISTORY} SELECT * FROM {layers.gold_checks('daily', 'hourly', _FRESHNESS_CHECK)}"

GOLD_DAILY_ROUTE_PERFORMANCE = f"{WITH_HISTORY} SELECT * FROM daily"

GOLD_HOURLY_VOLUME = f"{WITH_HISTORY} SELECT * FROM hourly"

_THROUGH_FIRST_FAILED_STAGE = (
    f"QUALIFY {STAGE_NO} <= coalesce(min({STAGE_NO}) FILTER (NOT passed) OVER (), 3)"
)

MEDALLION_FULL_RUN = f"{WITH_FEED} SELECT * FROM checks {_THROUGH_FIRST_FAILED_STAGE}"

MEDALLION_RESUME_AFTER_HALT = f"""{WITH_FEED},
strict_checks AS (
    SELECT * FROM checks WHERE stage <> 'silver'
    UNION ALL SELECT * FROM {layers.silver_checks("reports", "flights", max_loss=0.01)}),
first_attempt AS (SELECT * FROM strict_checks {_THROUGH_FIRST_FAILED_STAGE})
SELECT 1 AS attempt, * FROM first_attempt
UNION ALL
SELECT 2, * FROM checks
WHERE {STAGE_NO} >= (SELECT min({STAGE_NO}) FROM first_attempt WHERE NOT passed) {_THROUGH_FIRST_FAILED_STAGE}"""

LAKEHOUSE_FOLDER_RUN = f"""{WITH_FEED}
SELECT (SELECT count(*) FROM flight_feed) AS bronze_rows, {layers.LAYER_ROW_COUNTS},
       {layers.ANOMALY_COUNT}, (SELECT count(*) FROM checks WHERE NOT passed) AS failed_checks"""


def _extract_json_string(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


def _extract_json_number(path: str) -> str:
    raw_value = f"(doc ->> '$.{path}')"
    return rf"""CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match({raw_value}, '[+-]?(\d+\.?\d*|\.\d+)') THEN {raw_value}::DOUBLE END"""


CONFIG_LOAD = f"""
WITH settings AS (
    SELECT config_id,
           {_extract_json_string("source_csv_path")} AS source_csv_path,
           {_extract_json_string("tables.bronze")} AS bronze_table,
           {_extract_json_string("tables.silver")} AS silver_table,
           {_extract_json_string("tables.gold_daily_route_performance")} AS daily_table,
           {_extract_json_string("tables.gold_hourly_volume")} AS hourly_table,
           {_extract_json_string("tables.quality_log")} AS log_table,
           {_extract_json_number("quality_thresholds.max_null_rate")} AS max_null_rate,
           {_extract_json_number("quality_thresholds.min_silver_to_bronze_row_ratio")}
               AS min_silver_to_bronze_row_ratio,
           {_extract_json_number("quality_thresholds.max_gold_freshness_minutes")} AS max_gold_freshness_minutes,
           {_extract_json_number("quality_thresholds.z_score_threshold")} AS z_score_threshold,
           {_extract_json_number("on_time_delay_threshold_minutes")} AS minutes
    FROM (SELECT config_id, try_cast(document AS JSON) AS doc FROM run_configs)),
complete AS (
    SELECT * EXCLUDE (minutes), minutes::INTEGER AS on_time_delay_threshold_minutes
    FROM settings WHERE COLUMNS(*) IS NOT NULL AND minutes = try_cast(minutes AS INTEGER))
SELECT run_configs.config_id, complete.config_id IS NOT NULL AS valid,
       complete.* EXCLUDE (config_id)
FROM run_configs LEFT JOIN complete ON run_configs.config_id = complete.config_id"""
