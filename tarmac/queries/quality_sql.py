"""DuckDB reference queries for the data quality checks and audits."""

from tarmac.queries import layers_sql as layers
from tarmac.queries.layers_sql import (
    FIELDS,
    WITH_FEED,
    is_blank,
    count_where,
    fraction_where,
)
from tarmac.queries.loads_sql import CONFIG_LOAD

BRONZE_QUALITY_CHECKS = f"SELECT * FROM {layers.bronze_checks('flight_feed')}"

SILVER_QUALITY_CHECKS = f"{WITH_FEED} SELECT * FROM checks WHERE stage = 'silver'"

PREVIEW_QUALITY_CHECKS = f"""{WITH_FEED}
SELECT * REPLACE (coalesce(check_value, 0) AS check_value) FROM checks"""

BLANK_RATES = f"""
    count(*) AS row_count, {fraction_where(is_blank("flight_id"))} AS flight_id_null_rate,
    {fraction_where(is_blank("origin"))} AS origin_null_rate,
    {fraction_where(is_blank("dest"))} AS destination_null_rate"""
RATES_PASS = (
    "greatest(flight_id_null_rate, origin_null_rate, destination_null_rate) < 0.01"
)

DELIVERY_QUALITY_CHECKS = f"""{layers.WITH_DELIVERIES},
rates AS (
    SELECT file_id, {BLANK_RATES} FROM delivered GROUP BY file_id
    UNION ALL
    SELECT file_id, 0, 1, 1, 1 FROM headers ANTI JOIN delivered USING (file_id)
    WHERE len(missing) = 0)
SELECT file_id, file_name, coalesce(array_to_string(missing, ', '), '') AS missing_columns,
       rates.* EXCLUDE (file_id), coalesce({RATES_PASS}, false) AS passed
FROM headers LEFT JOIN rates USING (file_id)"""

QUALITY_GATE_BY_CONFIG = f"""{WITH_FEED},
configs AS (SELECT * FROM ({CONFIG_LOAD}) WHERE valid),
halts AS (
    SELECT config_id, stage, string_agg(check_name, ', ' ORDER BY check_name) AS failed_checks
    FROM configs JOIN checks ON CASE
        WHEN check_name LIKE '%null_rate' THEN check_value >= max_null_rate
        WHEN check_name LIKE '%difference_rate'
            THEN check_value > round(1 - min_silver_to_bronze_row_ratio, 12)
        ELSE NOT passed END
    GROUP BY config_id, stage
    QUALIFY row_number() OVER (PARTITION BY config_id ORDER BY {layers.STAGE_NO}) = 1)
SELECT config_id, stage AS halted_stage, coalesce(failed_checks, '') AS failed_checks,
       CASE WHEN coalesce(stage, 'gold') = 'gold'
            THEN (SELECT count(*) FROM daily WHERE abs(delay_z_score) >= z_score_threshold)
       END AS anomalies
FROM configs LEFT JOIN halts USING (config_id)"""

SILVER_REJECTED_ROWS = f"""
SELECT {layers.RECORD_COLUMNS},
       CASE WHEN coalesce(flight_id, '') = '' THEN 'missing_flight_id'
            WHEN row_number() OVER (PARTITION BY flight_id ORDER BY {layers.DEDUP_ORDER}) > 1
                THEN 'superseded'
            WHEN coalesce(origin, '') = '' THEN 'missing_origin'
            WHEN coalesce(dest, '') = '' THEN 'missing_dest' END AS reason
FROM {layers.clean_and_cast("flight_feed")} QUALIFY reason IS NOT NULL"""

_CONFLICTS = ", ".join(
    f"CASE WHEN count(DISTINCT json_array({name})) > 1 THEN '{name}' END"
    for name in FIELDS.split(", ")
)
DUPLICATE_CONFLICTS = f"""
SELECT flight_id, count(*) AS reports, count(DISTINCT json_array({FIELDS})) AS versions,
       concat_ws(', ', {_CONFLICTS}) AS conflicting_fields,
       min(delay_min) AS min_delay_min, max(delay_min) AS max_delay_min
FROM {layers.clean_and_cast("flight_feed")} WHERE flight_id <> '' GROUP BY flight_id HAVING reports > 1"""


def _column_profile_sql(
    name: str, unreadable: str = "false", altered: str = "false"
) -> str:
    return f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows,
           {count_where(is_blank(name))} AS blank_rows,
           {count_where(f"NOT {is_blank(name)} AND {unreadable}")} AS unreadable_rows,
           {count_where(f"NOT {is_blank(name)} AND {altered}")} AS altered_rows
    FROM flight_feed"""


def _numeric_profile_sql(name: str) -> str:
    parsed_value = layers.parse_integer(name)
    return _column_profile_sql(
        name, f"{parsed_value} IS NULL", f"{parsed_value}::VARCHAR <> {name}"
    )


PARSE_FAILURE_PROFILE = "SELECT * FROM " + layers.union_all(
    _column_profile_sql(
        "flight_id", altered=f"{layers.trimmed('flight_id')} <> flight_id"
    ),
    *(
        _column_profile_sql(name, altered=f"upper({layers.trimmed(name)}) <> {name}")
        for name in ("origin", "dest", "status")
    ),
    *(
        _column_profile_sql(name, unreadable=f"{layers.parse_timestamp(name)} IS NULL")
        for name in ("scheduled_dep", "actual_dep")
    ),
    *map(_numeric_profile_sql, ("delay_min", "pax_count")),
)

LAYER_RECONCILIATION = f"""{WITH_FEED},
dates AS (
    SELECT flight_date, {count_where("NOT in_silver")} AS bronze_rows,
           {count_where("in_silver")} AS kept, coalesce(sum(pax_count), 0)::BIGINT AS passengers
    FROM (SELECT flight_date, true AS in_silver, pax_count FROM flights
          UNION ALL SELECT scheduled_dep_ts::DATE, false, NULL FROM reports)
    GROUP BY flight_date)
SELECT flight_date, bronze_rows, kept AS silver_rows, bronze_rows - kept AS removed_rows,
       kept AS daily_flights, kept AS hourly_flights, passengers AS silver_passengers,
       passengers AS daily_passengers, passengers AS hourly_passengers, true AS balanced
FROM dates"""

LATE_ARRIVAL_PROFILE = f"""
WITH lags AS (
    SELECT floor(epoch(delivered_at - {layers.parse_timestamp("scheduled_dep")}) / 3600)::BIGINT
               AS lag_hours,
           count(*) AS reports
    FROM flight_feed GROUP BY lag_hours)
SELECT *, sum(reports) OVER (ORDER BY lag_hours) / sum(reports) OVER () AS cumulative_share
FROM lags WHERE lag_hours IS NOT NULL
UNION ALL SELECT *, NULL FROM lags WHERE lag_hours IS NULL"""

DELAY_CONSISTENCY_AUDIT = """
SELECT flight_id, delay_min, status,
       epoch(actual_dep_ts - scheduled_dep_ts) / 60 AS clock_delay_min,
       coalesce(abs(clock_delay_min - delay_min) >= 1, false) AS delay_mismatch,
       coalesce(status = 'ON_TIME' AND delay_min > 15 OR status = 'DELAYED' AND delay_min <= 15,
                false) AS status_mismatch,
       coalesce(status = 'CANCELLED' AND actual_dep_ts IS NOT NULL, false)
           AS cancelled_but_departed,
       coalesce(status NOT IN ('ON_TIME', 'DELAYED', 'CANCELLED'), true) AS unknown_status
FROM flight_history
WHERE delay_mismatch OR status_mismatch OR cancelled_but_departed OR unknown_status"""
