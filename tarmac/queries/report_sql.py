"""DuckDB SQL for the expected results of the BI report's visuals."""

from tarmac.queries.layers_sql import WITH_HISTORY

_AVERAGE_MEASURES = """
    avg(avg_delay_min) AS avg_delay_min, avg(on_time_pct) AS on_time_pct,
    avg(cancellation_rate) AS cancellation_rate"""
_ANOMALY_COUNT = "count(*) FILTER (delay_anomaly_flag) AS anomalous_route_days"
_ROUTE_FILTER = "coalesce(saved.route, 'all') IN ('all', daily.route)"
_DATE_RANGE_FILTER = """
    (date_from IS NULL OR flight_date >= date_from) AND (date_to IS NULL OR flight_date <= date_to)
"""

BI_KPI_CARDS = f"""{WITH_HISTORY}
SELECT filter_id, count(daily.route) AS route_days, {_AVERAGE_MEASURES}, {_ANOMALY_COUNT}
FROM report_filters saved LEFT JOIN daily ON {_ROUTE_FILTER} AND {_DATE_RANGE_FILTER}
GROUP BY filter_id"""

BI_ON_TIME_TREND = f"""{WITH_HISTORY}
SELECT filter_id, flight_date, count(*) AS route_days, avg(on_time_pct) AS on_time_pct
FROM report_filters saved JOIN daily ON {_ROUTE_FILTER}
GROUP BY filter_id, flight_date"""

BI_ROUTE_COMPARISON = f"""{WITH_HISTORY}
SELECT (row_number() OVER (ORDER BY avg_delay_min DESC, route, origin))::INTEGER AS delay_rank, *
FROM (SELECT origin, dest, route, count(*) AS route_days,
             sum(round(avg_delay_min * 100)) / (100 * count(*)) AS avg_delay_min
      FROM daily WHERE avg_delay_min IS NOT NULL GROUP BY origin, dest, route)
QUALIFY delay_rank <= 15"""

BI_PASSENGERS_BY_HOUR = f"""{WITH_HISTORY}
SELECT filter_id, scheduled_dep_hour, sum(scheduled_flights)::BIGINT AS scheduled_flights,
       sum(passenger_throughput)::BIGINT AS passenger_throughput
FROM report_filters saved
JOIN hourly ON coalesce(saved.origin, hourly.origin) = hourly.origin AND {_DATE_RANGE_FILTER}
GROUP BY filter_id, scheduled_dep_hour"""

BI_MEASURE_CUBE = f"""{WITH_HISTORY}
SELECT CASE grouping(flight_date, origin, dest)
           WHEN 7 THEN 'total' WHEN 3 THEN 'date' WHEN 5 THEN 'origin' WHEN 4 THEN 'route'
           ELSE 'date_origin' END AS level,
       flight_date, origin, dest, count(*) AS route_days, {_AVERAGE_MEASURES}, {_ANOMALY_COUNT},
       sum(passenger_count)::BIGINT AS passenger_throughput
FROM daily
GROUP BY GROUPING SETS ((), (flight_date), (origin), (origin, dest), (flight_date, origin))
HAVING route_days > 0"""

CALENDAR_MODEL = f"""{WITH_HISTORY},
calendar AS (
    SELECT unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM flights),
of_daily AS (
    SELECT calendar_date, isodow(calendar_date)::INTEGER AS iso_weekday,
           count(route) AS route_days, {_ANOMALY_COUNT}, {_AVERAGE_MEASURES}
    FROM calendar LEFT JOIN daily ON flight_date = calendar_date GROUP BY calendar_date),
of_hourly AS (
    SELECT calendar_date, coalesce(sum(scheduled_flights), 0)::BIGINT AS scheduled_flights,
           coalesce(sum(delayed_flights), 0)::BIGINT AS delayed_flights,
           sum(passenger_throughput)::BIGINT AS passenger_throughput
    FROM calendar LEFT JOIN hourly ON flight_date = calendar_date GROUP BY calendar_date)
SELECT * FROM of_daily JOIN of_hourly USING (calendar_date)"""
