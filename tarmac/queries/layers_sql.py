"""DuckDB SQL builders for the three medallion layers, used by the other ``*_sql`` modules.

Layer builders take a table name or a parenthesized subquery and return a parenthesized subquery.
They are deliberately simple and share no code with the Spark jobs they validate.
"""

IS_OPERATED = "status <> 'CANCELLED'"
ON_TIME = f"{IS_OPERATED} AND delay_min <= 15"
FIELDS = "origin, dest, scheduled_dep_ts, actual_dep_ts, delay_min, status, pax_count"
RECORD_COLUMNS = f"flight_id, {FIELDS}, source_file"
DEDUP_ORDER = """
    actual_dep_ts DESC NULLS LAST, delay_min DESC NULLS LAST, pax_count DESC NULLS LAST,
    status DESC NULLS LAST, origin DESC NULLS LAST, dest DESC NULLS LAST,
    scheduled_dep_ts DESC NULLS LAST, source_file DESC NULLS LAST"""


def trimmed(expr: str) -> str:
    """Trim leading and trailing spaces; an empty input becomes null."""
    return f"trim(nullif({expr}, ''), ' ')"


def is_blank(expr: str) -> str:
    """Check whether a string is null, empty or only spaces."""
    return f"(coalesce(trim({expr}, ' '), '') = '')"


def parse_timestamp(expr: str) -> str:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; invalid input becomes null."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    is_valid_format = (
        f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_valid_format} THEN try_cast({expr} AS TIMESTAMP) END"


def parse_integer(expr: str) -> str:
    """Parse a decimal string and truncate it to an integer; invalid input becomes null."""
    return rf"try_cast(regexp_extract({expr}, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER)"


def count_where(condition: str) -> str:
    """Count the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def fraction_where(condition: str) -> str:
    """Compute the fraction of rows matching a condition, or 1 for empty input."""
    return f"coalesce({count_where(condition)} / nullif(count(*), 0), 1)"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Divide two integers, using integer arithmetic to round half away from zero."""
    scale = 10**decimals
    scaled_ratio = f"(abs({numerator}) * {2 * scale} + {denominator}) // nullif(2 * {denominator}, 0)"
    return f"sign({numerator}) * ({scaled_ratio}) / {scale}"


def clean_and_cast(bronze: str) -> str:
    """Clean the raw flight reports and cast their columns to the Silver types."""
    return f"""(
    SELECT {trimmed("flight_id")} AS flight_id,
           upper({trimmed("origin")}) AS origin,
           upper({trimmed("dest")}) AS dest,
           {parse_timestamp("scheduled_dep")} AS scheduled_dep_ts,
           {parse_timestamp("actual_dep")} AS actual_dep_ts,
           coalesce({parse_integer("delay_min")}, 0) AS delay_min,
           upper({trimmed("status")}) AS status,
           {parse_integer("pax_count")} AS pax_count,
           * EXCLUDE (flight_id, origin, dest, scheduled_dep, actual_dep, delay_min, status,
                      pax_count)
    FROM {bronze})"""


def with_delay_classes(flights: str) -> str:
    """Add the flight date, delay flag and delay bucket columns."""
    return f"""(
    SELECT {RECORD_COLUMNS}, scheduled_dep_ts::DATE AS flight_date, delay_min > 15 AS delay_flag,
           CASE WHEN status = 'CANCELLED' THEN 'Cancelled'
                WHEN delay_min < 0 THEN 'Early'
                WHEN delay_min <= 15 THEN 'On time (<=15m)'
                WHEN delay_min <= 60 THEN 'Delayed (16-60m)'
                ELSE 'Delayed (60m+)' END AS delay_bucket
    FROM {flights})"""


def silver(reports: str) -> str:
    """Deduplicate typed reports by flight ID, then drop rows with missing keys."""
    return with_delay_classes(f"""(
    SELECT * FROM (
        SELECT * FROM {reports}
        QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY {DEDUP_ORDER}) = 1)
    WHERE flight_id <> '' AND origin <> '' AND dest <> '')""")


def daily(flights: str) -> str:
    """Aggregate flights by date and route into the daily Gold table."""
    return f"""(
    WITH counted AS (
        SELECT flight_date, origin, dest, count(*) AS scheduled_flights,
               {count_where(IS_OPERATED)} AS operated_flights,
               {count_where("status = 'CANCELLED'")} AS cancelled_flights,
               sum(pax_count)::BIGINT AS passenger_count,
               sum(delay_min) FILTER ({IS_OPERATED}) AS delay_sum,
               {count_where(ON_TIME)} AS on_time_flights
        FROM {flights} GROUP BY flight_date, origin, dest),
    measured AS (
        SELECT * EXCLUDE (delay_sum, on_time_flights),
               {rounded_ratio("delay_sum", "operated_flights", 2)} AS avg_delay_min,
               on_time_flights, origin || ' → ' || dest AS route,
               {rounded_ratio("on_time_flights", "operated_flights", 4)} AS on_time_pct,
               {rounded_ratio("cancelled_flights", "scheduled_flights", 4)} AS cancellation_rate
        FROM counted),
    scored AS (
        SELECT *, coalesce(round({z_score("avg_delay_min", "peers")}, 3), 0) AS delay_z_score
        FROM measured WINDOW peers AS (PARTITION BY origin, dest))
    SELECT *, abs(delay_z_score) >= 3 AS delay_anomaly_flag FROM scored)"""


def z_score(value: str, window: str) -> str:
    """Compute a value's z-score over a window, or null if all values in the window are equal."""
    return f"""CASE WHEN min({value}) OVER {window} < max({value}) OVER {window}
        THEN ({value} - avg({value}) OVER {window}) / stddev_samp({value}) OVER {window} END"""


def hourly(flights: str) -> str:
    """Aggregate flights by date, hour and route into the hourly Gold table."""
    return f"""(
    SELECT flight_date, hour(scheduled_dep_ts)::INTEGER AS scheduled_dep_hour, origin, dest,
           count(*) AS scheduled_flights, sum(pax_count)::BIGINT AS passenger_throughput,
           {count_where("delay_flag")} AS delayed_flights, origin || ' → ' || dest AS route
    FROM {flights} GROUP BY flight_date, scheduled_dep_hour, origin, dest)"""


def check(
    stage: str,
    name: str,
    metric: str,
    source: str,
    operator: str | None,
    threshold: float,
) -> str:
    """Check ``metric`` over ``source`` against ``threshold``; with no operator, pass as INFO."""
    passed, severity = (
        (f"check_value {operator} threshold", "ERROR") if operator else ("true", "INFO")
    )
    return f"""
    SELECT '{stage}' AS stage, '{name}' AS check_name, check_value, threshold,
           {passed} AS passed, '{severity}' AS severity
    FROM (SELECT ({metric})::DOUBLE AS check_value, {threshold}::DOUBLE AS threshold FROM {source})"""


def union_all(*selects: str) -> str:
    """Combine SELECT statements into one subquery with UNION ALL."""
    return f"({' UNION ALL '.join(selects)})"


def bronze_checks(source: str) -> str:
    """Build the five Bronze checks, assuming the source has all required columns."""
    key_labels = {"flight_id": "flight_id", "origin": "origin", "dest": "destination"}
    return union_all(
        check("bronze", "required_columns_present", "0 * count(*)", source, "<=", 0),
        check("bronze", "bronze_row_count_positive", "count(*)", source, ">=", 1),
        *(
            check(
                "bronze",
                f"{label}_null_rate",
                fraction_where(is_blank(key)),
                source,
                "<",
                0.01,
            )
            for key, label in key_labels.items()
        ),
    )


def silver_checks(reports: str, flights: str, max_loss: float = 0.05) -> str:
    """Build the nine Silver checks for ``flights`` derived from the typed ``reports``."""
    input_count = f"(SELECT count(*) FROM {reports})"
    loss_rate = f"coalesce(abs(count(*) - {input_count}) / nullif({input_count}, 0), 1)"
    distinct_ids = f"(SELECT DISTINCT flight_id FROM {reports})"
    required_columns = (
        "flight_id origin dest scheduled_dep_ts delay_min status pax_count".split()
    )
    return union_all(
        check(
            "silver",
            "silver_to_bronze_row_difference_rate",
            loss_rate,
            flights,
            "<=",
            max_loss,
        ),
        check(
            "silver",
            "duplicates_removed",
            f"{input_count} - count(*)",
            distinct_ids,
            None,
            0,
        ),
        *(
            check(
                "silver",
                f"{name}_null_rate",
                fraction_where(f"{name} IS NULL"),
                flights,
                "<",
                0.01,
            )
            for name in required_columns
        ),
    )


def gold_checks(daily_table: str, hourly_table: str, freshness_check: str) -> str:
    """Build the five Gold checks, including the caller-supplied ``freshness_check``."""
    avg_delay_null_rate = fraction_where("avg_delay_min IS NULL")
    return union_all(
        check(
            "gold", "daily_route_row_count_positive", "count(*)", daily_table, ">=", 1
        ),
        check(
            "gold",
            "hourly_volume_row_count_positive",
            "count(*)",
            hourly_table,
            ">=",
            1,
        ),
        check(
            "gold",
            "daily_avg_delay_null_rate",
            avg_delay_null_rate,
            daily_table,
            "<",
            0.01,
        ),
        freshness_check,
        check(
            "gold",
            "delay_anomaly_count",
            count_where("delay_anomaly_flag"),
            daily_table,
            None,
            3,
        ),
    )


PASSING_FRESHNESS_CHECK = (
    "SELECT 'gold', 'silver_to_gold_freshness_minutes', NULL, 60, true, 'ERROR'"
)

# CTEs for the stored flights and their Gold tables.
WITH_HISTORY = f"""
WITH flights AS {with_delay_classes("flight_history")},
     daily AS {daily("flights")},
     hourly AS {hourly("flights")}"""

# CTEs for every layer built from the feed, and all 19 quality checks.
WITH_FEED = f"""
WITH reports AS MATERIALIZED {clean_and_cast("flight_feed")},
     flights AS MATERIALIZED {silver("reports")},
     daily AS MATERIALIZED {daily("flights")},
     hourly AS {hourly("flights")},
     checks AS (
         SELECT * FROM {bronze_checks("flight_feed")}
         UNION ALL SELECT * FROM {silver_checks("reports", "flights")}
         UNION ALL SELECT * FROM {gold_checks("daily", "hourly", PASSING_FRESHNESS_CHECK)})"""

STAGE_NO = "list_position(['bronze', 'silver', 'gold'], stage)"

LAYER_ROW_COUNTS = """
    (SELECT count(*) FROM flights) AS silver_rows,
    (SELECT count(*) FROM daily) AS gold_daily_rows,
    (SELECT count(*) FROM hourly) AS gold_hourly_rows"""
ANOMALY_COUNT = "(SELECT count(*) FROM daily WHERE delay_anomaly_flag) AS anomalies"

REQUIRED_COLUMNS = (
    "flight_id origin dest scheduled_dep actual_dep delay_min status pax_count".split()
)
_COLUMNS_BY_HEADER = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in REQUIRED_COLUMNS
)

# CTEs that list each delivered file's missing columns and parse the rows of the accepted files.
WITH_DELIVERIES = rf"""
WITH file_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_id,
                 regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
          FROM flight_files)),
split_lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS line_no,
           [regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)] AS fields
    FROM file_lines WHERE NOT {is_blank("line")}),
headers AS (
    SELECT flight_files.*, fields AS header,
           [name FOR name IN {sorted(REQUIRED_COLUMNS)}
            IF NOT list_contains(coalesce(fields, []), name)] AS missing
    FROM flight_files LEFT JOIN (SELECT * FROM split_lines WHERE line_no = 1) USING (file_id)),
delivered AS (
    SELECT file_id, {_COLUMNS_BY_HEADER}, file_name AS source_file
    FROM split_lines JOIN headers USING (file_id) WHERE line_no > 1 AND len(missing) = 0)"""
