"""DuckDB reference SQL for the dashboard queries."""

from tarmac.queries import layers_sql as layers
from tarmac.queries.anomalies_sql import ANOMALY_ALERTS
from tarmac.queries.layers_sql import ON_TIME, IS_OPERATED, WITH_HISTORY, count_where

_KPI_AGGREGATES = f"""
    count(*) AS scheduled_flights, {count_where(IS_OPERATED)} AS operated_flights,
    {count_where("status = 'CANCELLED'")} AS cancelled_flights,
    {count_where(ON_TIME)} AS on_time_flights,
    coalesce(sum(pax_count), 0)::BIGINT AS passenger_count,
    coalesce(sum(delay_min) FILTER ({IS_OPERATED}) / operated_flights, 0) AS avg_delay_min,
    coalesce(on_time_flights / nullif(operated_flights, 0), 0) AS on_time_pct,
    coalesce(cancelled_flights / nullif(scheduled_flights, 0), 0) AS cancellation_rate"""
_COVERAGE_AGGREGATES = """
    min(flight_date) AS first_date, max(flight_date) AS last_date,
    count(DISTINCT flight_date) AS days, count(DISTINCT (origin, dest)) AS routes"""
_IS_TREND_POINT = "flight_date IS NOT NULL AND operated_flights > 0"

DASHBOARD_MODEL = f"""{layers.WITH_FEED}
SELECT {_COVERAGE_AGGREGATES}, {_KPI_AGGREGATES}, (SELECT count(*) FROM flight_feed) AS bronze_rows,
       {layers.LAYER_ROW_COUNTS}, (SELECT count(*) FROM daily WHERE {_IS_TREND_POINT}) AS route_trend_points,
       {layers.ANOMALY_COUNT}, (SELECT count(*) FROM checks WHERE passed) AS checks_passed
FROM flights"""

NETWORK_KPIS = (
    f"{WITH_HISTORY} SELECT {_KPI_AGGREGATES}, {_COVERAGE_AGGREGATES} FROM flights"
)

ON_TIME_TREND = f"""{WITH_HISTORY}
SELECT flight_date, operated_flights, on_time_flights, on_time_pct
FROM (SELECT flight_date, {_KPI_AGGREGATES} FROM flights GROUP BY flight_date)
WHERE flight_date IS NOT NULL"""

ROUTE_SUMMARY = f"""{WITH_HISTORY}
SELECT *, row_number() OVER (ORDER BY avg_delay_min DESC, route, origin) AS delay_rank
FROM (SELECT origin, dest, origin || ' → ' || dest AS route, {_KPI_AGGREGATES}
      FROM flights GROUP BY origin, dest)"""

TOP_DELAY_ROUTES = f"""
SELECT delay_rank::INTEGER AS delay_rank, origin, dest, route, operated_flights, avg_delay_min
FROM ({ROUTE_SUMMARY}) WHERE delay_rank <= 10"""

ROUTE_TRENDS = f"""{WITH_HISTORY}
SELECT origin, dest, route, count(*)::INTEGER AS points,
       list(struct_pack(flight_date, on_time_pct) ORDER BY flight_date) AS trend
FROM daily WHERE {_IS_TREND_POINT} GROUP BY origin, dest, route"""

_TREND_POINTS = f"""
    SELECT origin, dest, route, generate_subscripts(trend, 1) AS position,
           unnest(trend, recursive := true)
    FROM ({ROUTE_TRENDS})"""

DASHBOARD_PUBLISH_FROM_GOLD = f"""
WITH flight_history AS MATERIALIZED {layers.silver(layers.clean_and_cast("flight_feed"))}
SELECT section, origin, dest, position, route, flight_date, scheduled_flights, operated_flights,
       cancelled_flights, on_time_flights, passenger_count, avg_delay_min, on_time_pct,
       cancellation_rate, delay_z_score
FROM (
    SELECT 'network_kpis' AS section, 1 AS position, * FROM ({NETWORK_KPIS})
    UNION ALL BY NAME
    SELECT 'on_time_trend' AS section, row_number() OVER (ORDER BY flight_date) AS position, *
    FROM ({ON_TIME_TREND})
    UNION ALL BY NAME
    SELECT 'route_summary' AS section, delay_rank AS position, * FROM ({ROUTE_SUMMARY})
    UNION ALL BY NAME
    SELECT 'anomaly_alerts' AS section, alert_rank AS position, * FROM ({ANOMALY_ALERTS})
    UNION ALL BY NAME
    SELECT 'route_trends' AS section, * FROM ({_TREND_POINTS}))"""

ROLLING_ROUTE_ON_TIME = f"""{WITH_HISTORY},
pairs AS (
    SELECT origin, dest, today.flight_date, today.flight_date - earlier.flight_date < 7 AS recent,
           earlier.operated_flights AS operated, earlier.on_time_flights AS on_time
    FROM daily today JOIN daily earlier USING (origin, dest)
    WHERE today.flight_date - earlier.flight_date BETWEEN 0 AND 13)
SELECT origin, dest, flight_date,
       coalesce(sum(operated) FILTER (recent), 0)::BIGINT AS operated_7d,
       sum(on_time) FILTER (recent) / nullif(operated_7d, 0) AS on_time_pct_7d,
       coalesce(sum(operated) FILTER (NOT recent), 0)::BIGINT AS operated_prior_7d,
       sum(on_time) FILTER (NOT recent) / nullif(operated_prior_7d, 0) AS on_time_pct_prior_7d
FROM pairs GROUP BY origin, dest, flight_date"""

ROUTE_SERVICE_GAPS = f"""{WITH_HISTORY}
SELECT origin, dest, flight_date + 1 AS gap_start, next_date - 1 AS gap_end,
       next_date - flight_date - 1 AS gap_days, served_days
FROM (SELECT *, count(*) OVER (PARTITION BY origin, dest) AS served_days,
             lead(flight_date) OVER (PARTITION BY origin, dest ORDER BY flight_date) AS next_date
      FROM daily WHERE flight_date IS NOT NULL)
WHERE gap_days >= 7"""

ROUTE_FOCUS = f"""{WITH_HISTORY},
views AS (
    SELECT origin || ' → ' || dest AS shown_route, {_KPI_AGGREGATES},
           count(DISTINCT flight_date) FILTER ({IS_OPERATED}) AS trend_days
    FROM flights GROUP BY shown_route
    UNION ALL SELECT 'all', {_KPI_AGGREGATES}, count(DISTINCT flight_date) FROM flights)
SELECT filter_id, views.*,
       (SELECT count(*) FROM daily WHERE delay_anomaly_flag
           AND coalesce(saved.route, 'all') IN ('all', daily.route)) AS flagged_days
FROM report_filters saved JOIN views
  ON shown_route = if(saved.route IN (SELECT route FROM daily), saved.route, 'all')"""

ANOMALY_SEARCH = rf"""
SELECT filter_id, (row_number() OVER (PARTITION BY filter_id ORDER BY alert_rank))::INTEGER
           AS position,
       count(*) OVER (PARTITION BY filter_id) AS matches, flight_date, alerts.route, avg_delay_min,
       delay_z_score, cancellation_rate, scheduled_flights
FROM report_filters saved JOIN ({ANOMALY_ALERTS}) alerts
  ON coalesce(saved.route, 'all') IN ('all', alerts.route)
 AND contains(lower(concat_ws(' ', flight_date, alerts.route)),
              lower(regexp_replace(coalesce(search_text, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')))
QUALIFY position <= 18"""
