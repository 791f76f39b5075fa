"""DuckDB reference queries for the incremental loads, computed by full recomputation."""

from tarmac.queries import layers_sql as layers
from tarmac.queries.layers_sql import (
    DEDUP_ORDER,
    FIELDS,
    RECORD_COLUMNS,
    WITH_HISTORY,
    count_where,
    union_all,
)


def _updates_sql(until: str) -> str:
    return f"""(
    SELECT * FROM flight_updates
    WHERE bronze_loaded_at > TIMESTAMP '2025-04-01' AND bronze_loaded_at <= TIMESTAMP '{until}')"""


def _merged(until: str) -> str:
    typed_updates = (
        f"SELECT {RECORD_COLUMNS} FROM {layers.clean_and_cast(_updates_sql(until))}"
    )
    return layers.silver(
        union_all(f"SELECT {RECORD_COLUMNS} FROM flight_history", typed_updates)
    )


def _run_summary_sql(run_no: int, since: str, until: str) -> str:
    return f"""(
    WITH flights AS {_merged(until)},
         daily AS {layers.daily("flights")},
         hourly AS {layers.hourly("flights")}
    SELECT {run_no} AS run_no, count(*) AS rows_appended, {layers.LAYER_ROW_COUNTS},
           {layers.ANOMALY_COUNT}
    FROM {_updates_sql(until)} WHERE bronze_loaded_at > TIMESTAMP '{since}')"""


_WITH_MERGE = f"""{WITH_HISTORY},
merged AS {_merged("infinity")},
changes AS (
    SELECT flight_id,
           CASE WHEN was.fields IS NULL THEN 'insert' WHEN now.fields IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           was.origin AS old_origin, was.dest AS old_dest,
           was.flight_date AS old_flight_date, was.delay_min AS old_delay_min,
           now.origin AS new_origin, now.dest AS new_dest,
           now.flight_date AS new_flight_date, now.delay_min AS new_delay_min
    FROM (SELECT *, json_array({FIELDS}) AS fields FROM flights) was
    FULL JOIN (SELECT *, json_array({FIELDS}) AS fields FROM merged) now USING (flight_id)
    WHERE was.fields IS DISTINCT FROM now.fields),
touched AS (
    SELECT old_flight_date AS flight_date, old_origin AS origin, old_dest AS dest FROM changes
    UNION SELECT new_flight_date, new_origin, new_dest FROM changes)"""

BRONZE_INCREMENTAL_APPEND = f"""
SELECT run_no, {count_where("delivered_at > since::TIMESTAMP")} AS rows_appended,
       count(delivered_at) AS bronze_rows, max(delivered_at) AS watermark
FROM (VALUES (1, '-infinity', '2025-06-01'), (2, '2025-06-01', '2025-07-01'),
             (3, '2025-07-01', '2025-07-01'), (4, '2025-07-01', 'infinity')
     ) runs (run_no, since, until)
LEFT JOIN flight_feed ON delivered_at <= until::TIMESTAMP
GROUP BY run_no"""

SILVER_INCREMENTAL_MERGE = f"{_WITH_MERGE} SELECT * FROM merged"

SILVER_MERGE_CHANGES = f"{_WITH_MERGE} SELECT * FROM changes"

GOLD_DAILY_INCREMENTAL_REFRESH = f"""{_WITH_MERGE}
SELECT *, EXISTS (FROM touched WHERE touched.origin = gold.origin AND touched.dest = gold.dest)
          AS refreshed
FROM {layers.daily("merged")} gold"""

GOLD_HOURLY_INCREMENTAL_REFRESH = f"""{_WITH_MERGE}
SELECT *, EXISTS (FROM touched WHERE touched.origin = gold.origin AND touched.dest = gold.dest
                  AND touched.flight_date IS NOT DISTINCT FROM gold.flight_date) AS refreshed
FROM {layers.hourly("merged")} gold"""

MEDALLION_INCREMENTAL_RUN = "SELECT * FROM " + union_all(
    _run_summary_sql(1, "2025-04-01", "2025-04-03"),
    _run_summary_sql(2, "2025-04-03", "2025-04-06"),
    _run_summary_sql(3, "2025-04-06", "infinity"),
)

ANOMALY_FLAG_CHANGES = f"""{_WITH_MERGE}
SELECT coalesce(was.flight_date, now.flight_date) AS flight_date,
       coalesce(was.origin, now.origin) AS origin, coalesce(was.dest, now.dest) AS dest,
       CASE WHEN now.delay_anomaly_flag THEN 'raised' ELSE 'cleared' END AS change_type,
       was.avg_delay_min AS old_avg_delay_min, was.delay_z_score AS old_z_score,
       now.avg_delay_min AS new_avg_delay_min, now.delay_z_score AS new_z_score
FROM daily was FULL JOIN {layers.daily("merged")} now
  ON was.origin = now.origin AND was.dest = now.dest
 AND was.flight_date IS NOT DISTINCT FROM now.flight_date
WHERE coalesce(was.delay_anomaly_flag, false) <> coalesce(now.delay_anomaly_flag, false)"""

SILVER_FLIGHT_VERSIONS = f"""
WITH reports AS (
    SELECT * FROM {layers.clean_and_cast("flight_feed")} WHERE flight_id <> ''
    QUALIFY row_number() OVER (PARTITION BY flight_id, delivered_at ORDER BY {DEDUP_ORDER}) = 1),
loads AS (SELECT flight_id, delivered_at AS valid_from FROM reports),
states AS (
    SELECT flight_id, {FIELDS}, valid_from, json_array({FIELDS}) AS fields
    FROM loads JOIN reports USING (flight_id) WHERE delivered_at <= valid_from
    QUALIFY row_number() OVER (PARTITION BY flight_id, valid_from ORDER BY {DEDUP_ORDER}) = 1),
versions AS (
    SELECT * FROM states
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY flight_id ORDER BY valid_from))
SELECT flight_id, {FIELDS}, (row_number() OVER flight)::INTEGER AS version, valid_from,
       lead(valid_from) OVER flight AS valid_to,
       coalesce(origin <> '' AND dest <> '', false) AS in_silver
FROM versions WINDOW flight AS (PARTITION BY flight_id ORDER BY valid_from)"""

_DELIVERED_BY_JULY = (
    "(SELECT * FROM flight_feed WHERE delivered_at <= TIMESTAMP '2025-07-01')"
)
SILVER_AS_OF = f"SELECT flight_id, {FIELDS} FROM {layers.silver(layers.clean_and_cast(_DELIVERED_BY_JULY))}"

SILVER_PUBLISH_AFTER_GATE = f"""{layers.WITH_FEED},
assessed AS (
    SELECT 1 AS attempt, * FROM {layers.silver_checks("reports", "flights", max_loss=0.01)}
    UNION ALL SELECT 2, * FROM checks WHERE stage = 'silver'),
attempts AS (
    SELECT attempt,
           coalesce(string_agg(check_name, ', ' ORDER BY check_name) FILTER (NOT passed), '')
               AS failed_checks,
           bool_and(passed) AS published
    FROM assessed GROUP BY attempt),
tables AS (
    SELECT true AS replaced, count(*) AS table_rows, min(flight_date) AS first_date,
           max(flight_date) AS last_date FROM flights
    UNION ALL
    SELECT false, count(*), min(scheduled_dep_ts)::DATE, max(scheduled_dep_ts)::DATE
    FROM flight_history)
SELECT * EXCLUDE (replaced)
FROM (SELECT *, bool_or(published) OVER (ORDER BY attempt) AS replaced FROM attempts)
JOIN tables USING (replaced)"""

_FEED_AFTER_ROLLBACK = """(
    SELECT * FROM flight_feed
    WHERE source_file NOT IN (
        SELECT source_file FROM flight_feed
        WHERE delivered_at::DATE IN (DATE '2025-05-31', DATE '2025-07-07')))"""

DELIVERY_ROLLBACK = f"""{layers.WITH_FEED}
SELECT repaired.*, coalesce(daily.scheduled_flights, 0) AS flights_before
FROM {layers.daily(layers.silver(layers.clean_and_cast(_FEED_AFTER_ROLLBACK)))} repaired
LEFT JOIN daily ON (repaired.origin, repaired.dest) = (daily.origin, daily.dest)
               AND repaired.flight_date IS NOT DISTINCT FROM daily.flight_date"""


def _full_run_sql(run_no: int, file_filter: str) -> str:
    """Build a one-row summary of an ungated full load of the files matching ``file_filter``."""
    return f"""(
    WITH bronze AS MATERIALIZED (
             SELECT * FROM delivered WHERE file_id IN (
                 SELECT min(file_id) FROM flight_files WHERE {file_filter} GROUP BY file_name, content)),
         reports AS MATERIALIZED {layers.clean_and_cast("bronze")},
         flights AS MATERIALIZED {layers.silver("reports")},
         daily AS MATERIALIZED {layers.daily("flights")},
         hourly AS {layers.hourly("flights")},
         checks AS (
             SELECT * FROM {layers.bronze_checks("bronze")}
             UNION ALL SELECT * FROM {layers.silver_checks("reports", "flights")}
             UNION ALL SELECT * FROM {layers.gold_checks("daily", "hourly", layers.PASSING_FRESHNESS_CHECK)})
    SELECT {run_no} AS run_no, (SELECT count(*) FROM bronze) AS bronze_rows, {layers.LAYER_ROW_COUNTS},
           (SELECT list([{layers.STAGE_NO}::VARCHAR, check_name])
            FROM checks WHERE NOT passed) AS bad,
           struct_pack(
               avg_delay_min := avg(avg_delay_min), on_time_pct := avg(on_time_pct),
               cancellation_rate := avg(cancellation_rate),
               anomalous_route_days := sum(delay_anomaly_flag::INTEGER)::BIGINT,
               passenger_throughput := sum(passenger_count)::BIGINT) AS totals
    FROM daily)"""


_FIRST_RUN = _full_run_sql(
    1, "delivered_at::DATE BETWEEN '2025-08-11' AND '2025-08-20'"
)

SCHEDULED_CATALOG_RUN = f"""{layers.WITH_DELIVERIES},
runs AS (
    SELECT *, list_concat(bad, CASE WHEN bronze_rows = lag(bronze_rows, 1, 0) OVER (ORDER BY run_no)
                                    THEN [['3', 'silver_to_gold_freshness_minutes']] END) AS failed
    FROM {union_all(_FIRST_RUN, _full_run_sql(2, "true"), _full_run_sql(3, "true"))}),
halts AS (SELECT *, coalesce(list_min(failed)[1]::INTEGER, 4) AS halt FROM runs)
SELECT run_no, ['bronze', 'silver', 'gold'][halt] AS halted_stage,
       coalesce(array_to_string(list_sort([one[2] FOR one IN failed IF one[1] = halt::VARCHAR]),
                                ', '), '') AS failed_checks,
       bronze_rows,
       coalesce(last(if(halt > 1, silver_rows, NULL) IGNORE NULLS) OVER past, 0) AS silver_rows,
       coalesce(last(if(halt > 2, gold_daily_rows, NULL) IGNORE NULLS) OVER past, 0)
           AS gold_daily_rows,
       coalesce(last(if(halt > 2, gold_hourly_rows, NULL) IGNORE NULLS) OVER past, 0)
           AS gold_hourly_rows,
       unnest(last(if(halt > 2, totals, NULL) IGNORE NULLS) OVER past)
FROM halts WINDOW past AS (ORDER BY run_no)"""
