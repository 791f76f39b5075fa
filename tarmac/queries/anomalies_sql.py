"""DuckDB reference SQL for the anomaly queries."""

from tarmac.queries.layers_sql import IS_OPERATED, WITH_HISTORY, z_score

_ALERT_RANK_ORDER = "abs(delay_z_score) DESC, flight_date NULLS LAST, route, origin"
_WITH_SERIES = f"""{WITH_HISTORY},
series AS (
    SELECT flight_date, origin, dest, avg_delay_min FROM daily
    WHERE flight_date IS NOT NULL AND avg_delay_min IS NOT NULL)"""

ANOMALY_ALERTS = f"""{WITH_HISTORY}
SELECT flight_date, origin, dest, route, avg_delay_min, delay_z_score, cancellation_rate,
       scheduled_flights, row_number() OVER (ORDER BY {_ALERT_RANK_ORDER}) AS alert_rank
FROM daily WHERE delay_anomaly_flag"""

TOP_ANOMALY_ALERTS = f"""
SELECT alert_rank::INTEGER AS alert_rank, * EXCLUDE (alert_rank)
FROM ({ANOMALY_ALERTS}) WHERE alert_rank <= 12"""

ROUTE_ATTENTION_LIST = f"""{WITH_HISTORY}
SELECT origin, dest,
       (row_number() OVER (PARTITION BY origin, dest ORDER BY {_ALERT_RANK_ORDER}))::INTEGER
           AS position,
       flight_date, avg_delay_min, delay_z_score,
       count(*) OVER (PARTITION BY origin, dest) AS flagged_days
FROM daily WHERE delay_anomaly_flag QUALIFY position <= 4"""

ANOMALY_FLIGHT_DRILLDOWN = f"""{WITH_HISTORY}
SELECT flight_id, daily.flight_date, origin, dest,
       (row_number() OVER (
           PARTITION BY daily.flight_date, origin, dest
           ORDER BY sign(delay_z_score) * delay_min::BIGINT DESC, flight_id))::INTEGER AS position,
       delay_min, pax_count, delay_z_score, operated_flights
FROM daily JOIN flights USING (origin, dest)
WHERE daily.flight_date IS NOT DISTINCT FROM flights.flight_date
  AND delay_anomaly_flag AND {IS_OPERATED}
QUALIFY position <= 3"""

ANOMALY_EPISODES = f"""{WITH_HISTORY},
marked AS (
    SELECT *, lag(flight_date) OVER (PARTITION BY origin, dest ORDER BY flight_date)
              IS DISTINCT FROM flight_date - 1 AS opens
    FROM daily WHERE delay_anomaly_flag AND flight_date IS NOT NULL),
started AS (
    SELECT *, max(flight_date) FILTER (opens) OVER (PARTITION BY origin, dest ORDER BY flight_date)
              AS start_date
    FROM marked)
SELECT origin, dest, start_date, max(flight_date) AS end_date, count(*) AS days,
       sum(scheduled_flights)::BIGINT AS scheduled_flights,
       sum(cancelled_flights)::BIGINT AS cancelled_flights,
       coalesce(sum(passenger_count), 0)::BIGINT AS passenger_count,
       first(flight_date ORDER BY {_ALERT_RANK_ORDER}) AS peak_date,
       first(delay_z_score ORDER BY {_ALERT_RANK_ORDER}) AS peak_z_score
FROM started GROUP BY origin, dest, start_date"""

DISRUPTION_CLUSTERS = f"""{WITH_HISTORY},
late AS (SELECT * FROM daily WHERE delay_z_score >= 3 AND flight_date IS NOT NULL),
links AS (
    SELECT flight_date, origin, dest FROM late UNION SELECT flight_date, dest, origin FROM late),
airports AS (
    WITH RECURSIVE reach AS (
        SELECT flight_date, origin, origin AS reached FROM links
        UNION
        SELECT flight_date, reach.origin, links.dest
        FROM reach JOIN links USING (flight_date) WHERE links.origin = reached)
    SELECT flight_date, origin, min(reached) AS cluster_airport, count(*) AS cluster_airports
    FROM reach GROUP BY flight_date, origin)
SELECT flight_date, origin, dest, cluster_airport, count(*) OVER members AS cluster_routes,
       cluster_airports,
       coalesce(sum(passenger_count) OVER members, 0)::BIGINT AS cluster_passengers
FROM late JOIN airports USING (flight_date, origin)
WINDOW members AS (PARTITION BY flight_date, cluster_airport)"""

ROUTE_ZSCORE_UNROUNDED = f"""{WITH_HISTORY},
means AS (
    SELECT flight_date, origin, dest,
           sum(delay_min) FILTER ({IS_OPERATED}) / count(*) FILTER ({IS_OPERATED}) AS mean
    FROM flights GROUP BY flight_date, origin, dest),
scored AS (
    SELECT *, coalesce({z_score("mean", "peers")}, 0) AS score
    FROM means WINDOW peers AS (PARTITION BY origin, dest))
SELECT scored.flight_date, origin, dest, mean AS avg_delay_min, round(score, 6) AS delay_z_score,
       abs(round(score, 11)) >= 3 AS delay_anomaly_flag,
       (abs(round(score, 11)) >= 3) <> daily.delay_anomaly_flag AS differs_from_gold
FROM scored JOIN daily USING (origin, dest)
WHERE scored.flight_date IS NOT DISTINCT FROM daily.flight_date"""

TRAILING_ROUTE_ZSCORE = f"""{_WITH_SERIES}
SELECT *, coalesce(abs(trailing_z_score) >= 3, false) AS anomaly_flag
FROM (
    SELECT *, count(*) OVER past AS baseline_days,
           CASE WHEN baseline_days >= 7 THEN round({z_score("avg_delay_min", "past")}, 6) END
               AS trailing_z_score
    FROM series
    WINDOW past AS (PARTITION BY origin, dest ORDER BY flight_date
                    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))"""

ROBUST_ROUTE_ANOMALIES = f"""{_WITH_SERIES},
centred AS (
    SELECT *, round(median(avg_delay_min) OVER peers, 3) AS median_delay_min
    FROM series WINDOW peers AS (PARTITION BY origin, dest) QUALIFY count(*) OVER peers >= 11),
spread AS (
    SELECT *, round(median(abs(avg_delay_min - median_delay_min)) OVER peers, 4) AS mad
    FROM centred WINDOW peers AS (PARTITION BY origin, dest))
SELECT *, 0.6745 * (avg_delay_min - median_delay_min) / mad AS robust_score
FROM spread WHERE mad > 0 AND abs(robust_score) >= 3.5"""

CLIPPED_ROUTE_ANOMALIES = f"""{WITH_HISTORY}
SELECT * FROM (
    WITH RECURSIVE passes AS (
        SELECT flight_date, origin, dest, avg_delay_min, 1 AS round_no, delay_z_score AS z_score
        FROM daily WHERE avg_delay_min IS NOT NULL
        UNION ALL
        SELECT flight_date, origin, dest, avg_delay_min, round_no + 1,
               coalesce(round({z_score("avg_delay_min", "peers")}, 3), 0)
        FROM (SELECT * FROM passes
              QUALIFY max(abs(z_score)) OVER (PARTITION BY origin, dest) >= 3 AND abs(z_score) < 3)
        WINDOW peers AS (PARTITION BY origin, dest))
    SELECT * FROM passes WHERE abs(z_score) >= 3)"""

ROUTE_DELAY_TREND_FIT = f"""{_WITH_SERIES},
points AS (
    SELECT *, avg_delay_min AS y,
           flight_date - min(flight_date) OVER (PARTITION BY origin, dest) AS x
    FROM series)
SELECT origin, dest, count(*) AS route_days, min(flight_date) AS first_date,
       round(regr_intercept(y, x), 8) AS intercept_min,
       round(regr_slope(y, x), 8) AS slope_min_per_day,
       CASE WHEN min(y) < max(y) THEN round(regr_r2(y, x), 8) END AS r_squared
FROM points GROUP BY origin, dest HAVING route_days >= 11"""
