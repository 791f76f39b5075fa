"""DuckDB reference SQL for the airport queries."""

from tarmac.queries.layers_sql import IS_OPERATED, WITH_HISTORY, count_where
from tarmac.queries.loads_sql import CONFIG_LOAD


def _airport_traffic_sql(airport_column: str) -> str:
    return f"""(
    SELECT {airport_column} AS airport, flight_date, sum(scheduled_flights)::BIGINT AS flights,
           sum(on_time_flights) / nullif(sum(operated_flights), 0) AS on_time_pct,
           sum(passenger_count)::BIGINT AS passengers,
           {count_where("delay_anomaly_flag")} AS anomalies
    FROM daily WHERE flight_date IS NOT NULL GROUP BY airport, flight_date)"""


AIRPORT_DAILY_PERFORMANCE = f"""{WITH_HISTORY}
SELECT airport, flight_date,
       coalesce(outbound.flights, 0) AS outbound_flights,
       coalesce(inbound.flights, 0) AS inbound_flights,
       outbound.on_time_pct AS outbound_on_time_pct, inbound.on_time_pct AS inbound_on_time_pct,
       coalesce(outbound.passengers, 0) + coalesce(inbound.passengers, 0) AS passengers,
       coalesce(outbound.anomalies, 0) AS outbound_anomalies,
       coalesce(inbound.anomalies, 0) AS inbound_anomalies
FROM {_airport_traffic_sql("origin")} outbound FULL JOIN {_airport_traffic_sql("dest")} inbound USING (airport, flight_date)
"""

AIRPORT_PEAK_HOURS = f"""{WITH_HISTORY},
hours AS (
    SELECT origin, flight_date, hour(scheduled_dep_ts)::INTEGER AS peak_hour,
           coalesce(sum(pax_count), 0)::BIGINT AS peak_passengers, count(*) AS peak_flights,
           {count_where("delay_flag")} AS peak_delayed_flights
    FROM flights WHERE flight_date IS NOT NULL GROUP BY origin, flight_date, peak_hour)
SELECT *, (sum(peak_passengers) OVER (PARTITION BY origin, flight_date))::BIGINT AS day_passengers,
       CASE WHEN day_passengers > 0 THEN peak_passengers / day_passengers END AS peak_share
FROM hours
QUALIFY row_number() OVER (
    PARTITION BY origin, flight_date ORDER BY peak_passengers DESC, peak_hour) = 1"""

DELAY_BUCKET_DISTRIBUTION = f"""{WITH_HISTORY}
SELECT origin, delay_bucket, count(*) AS flights, coalesce(sum(pax_count), 0)::BIGINT AS passengers,
       count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
FROM flights GROUP BY origin, delay_bucket"""

ORIGIN_FRESHNESS = """
SELECT origin, count(*) AS flights, max(silver_loaded_at) AS latest_loaded_at,
       epoch(TIMESTAMP '2025-04-01 00:45' - latest_loaded_at) / 60 AS freshness_minutes,
       freshness_minutes < 60 AS passed
FROM flight_history GROUP BY origin"""

ON_TIME_BY_CONFIG = f"""
SELECT config_id, figures.*
FROM ({CONFIG_LOAD}) configs, LATERAL (
    SELECT origin, on_time_delay_threshold_minutes AS limit_minutes,
           {count_where(IS_OPERATED)} AS operated_flights,
           {count_where(f"{IS_OPERATED} AND delay_min <= on_time_delay_threshold_minutes")}
               AS on_time_flights,
           on_time_flights / nullif(operated_flights, 0) AS on_time_pct,
           {count_where("delay_min > on_time_delay_threshold_minutes")} AS delayed_flights
    FROM flight_history GROUP BY origin) figures
WHERE valid"""
