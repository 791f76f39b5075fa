"""DuckDB batch SQL for the expected final results of the streaming jobs."""

from tarmac.queries import layers_sql as layers
from tarmac.queries.layers_sql import IS_OPERATED, WITH_FEED, count_where
from tarmac.queries.quality_sql import BLANK_RATES, RATES_PASS

STREAM_BRONZE_APPEND = f"""{layers.WITH_DELIVERIES}
SELECT file_id, file_name,
       CASE WHEN len(missing) > 0 THEN 'refused'
            WHEN row_number() OVER (
                PARTITION BY file_name, content ORDER BY delivered_at, file_id) > 1 THEN 'repeat'
            ELSE 'loaded' END AS outcome,
       CASE WHEN outcome = 'loaded' THEN coalesce(lines, 0) ELSE 0 END AS bronze_rows
FROM headers
LEFT JOIN (SELECT file_id, count(*) AS lines FROM delivered GROUP BY file_id) USING (file_id)"""

STREAM_SILVER_UPSERT = f"""{WITH_FEED}
SELECT * FROM flights
JOIN (SELECT flight_id, count(*) AS reports FROM reports GROUP BY flight_id) USING (flight_id)"""

STREAM_GOLD_DAILY = f"{WITH_FEED} SELECT * FROM daily"

_HOURLY_VOLUME = f"""
    date_trunc('hour', scheduled_dep_ts) AS hour_start, origin, dest,
    count(*) AS scheduled_flights, sum(pax_count)::BIGINT AS passenger_throughput,
    {count_where("delay_min > 15")} AS delayed_flights"""
_WITHIN_ALLOWED_LATENESS = "bronze_loaded_at <= scheduled_dep_ts + INTERVAL 48 HOURS"

STREAM_HOURLY_VOLUME = f"SELECT {_HOURLY_VOLUME} FROM flight_history WHERE {_WITHIN_ALLOWED_LATENESS} GROUP BY ALL"

STREAM_CLOSED_HOURS = f"""
SELECT * FROM ({STREAM_HOURLY_VOLUME})
WHERE hour_start + INTERVAL 49 HOURS <= (SELECT max(bronze_loaded_at) FROM flight_history)"""

STREAM_QUALITY_MONITOR = f"""
SELECT delivered_at::DATE AS delivery_date, {BLANK_RATES}, {RATES_PASS} AS passed
FROM flight_feed GROUP BY delivery_date"""

STREAM_DELAY_ALERTS = f"""
WITH baselines AS (
    SELECT origin, dest, avg(delay_min) AS mean, stddev_samp(delay_min) AS deviation
    FROM flight_history WHERE {IS_OPERATED} GROUP BY origin, dest
    HAVING count(*) >= 11 AND count(DISTINCT delay_min) > 1),
scored AS (
    SELECT *, round((delay_min - mean) / deviation, 3) AS score
    FROM {layers.clean_and_cast("flight_updates")} JOIN baselines USING (origin, dest)
    WHERE {IS_OPERATED} AND flight_id <> '')
SELECT flight_id, origin, dest, min(bronze_loaded_at) AS first_alert_at,
       max(delay_min) AS max_delay_min, arg_max(score, delay_min) AS z_score
FROM scored WHERE score >= 3 GROUP BY flight_id, origin, dest"""

STREAM_DISRUPTION_SESSIONS = f"""
WITH disrupted AS (
    SELECT *, lag(scheduled_dep_ts) OVER (PARTITION BY origin ORDER BY scheduled_dep_ts) AS before
    FROM flight_history
    WHERE (status = 'CANCELLED' OR delay_min > 60) AND scheduled_dep_ts IS NOT NULL),
started AS (
    SELECT *, max(scheduled_dep_ts)
                  FILTER (before IS NULL OR scheduled_dep_ts > before + INTERVAL 60 MINUTES)
                  OVER (PARTITION BY origin ORDER BY scheduled_dep_ts) AS first_dep_ts
    FROM disrupted)
SELECT origin, first_dep_ts, max(scheduled_dep_ts) AS last_dep_ts, count(*) AS flights,
       {count_where("status = 'CANCELLED'")} AS cancelled_flights,
       coalesce(sum(pax_count), 0)::BIGINT AS passengers
FROM started GROUP BY origin, first_dep_ts"""
