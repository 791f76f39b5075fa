"""Audits of the dropped, altered and conflicting rows behind the quality gate's aggregate rates."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat_ws,
    count,
    count_if,
    every,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tarmac.functions import flights as flight
from tarmac.functions import parsing
from tarmac.functions.clock import hours_between, minutes_between
from tarmac.functions.stats import safe_divide, total
from tarmac.operators.ordering import with_running_total
from tarmac.operators.silver import DEDUP_ORDER_COLUMNS
from tarmac.schemas import FLIGHT_FIELDS, REPORT_COLUMNS, TYPED_COLUMNS
from tarmac.sources.scratch import materialize


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Return every typed report that is excluded from Silver, with the ``reason``.

    Candidate reports get a row id and are materialized. The deduplication survivors are joined back
    on that id, so a heavily duplicated report does not skew the join.
    """
    candidates = prefilter_reports(
        typed, (count("*") > 1) | ~every(flight.has_required_keys())
    )
    row_id = monotonically_increasing_id().alias("row_id")
    numbered = materialize(candidates.select(*TYPED_COLUMNS, row_id), "suspect-reports")
    survivor_id = F.max(struct(*DEDUP_ORDER_COLUMNS, "source_file", "row_id"))[
        "row_id"
    ].alias("row_id")
    survivors = (
        numbered.groupBy("flight_id")
        .agg(survivor_id)
        .select("row_id", lit(True).alias("is_best"))
    )
    flagged = numbered.join(survivors, "row_id", "left")
    reason = (
        when(~flight.has_flight_id(), "missing_flight_id")
        .when(isnull("is_best"), "superseded")
        .when(~parsing.is_non_empty(col("origin")), "missing_origin")
        .when(~parsing.is_non_empty(col("dest")), "missing_dest")
    )
    return flagged.select(*TYPED_COLUMNS, reason.alias("reason")).filter(
        isnotnull("reason")
    )


def duplicate_conflicts(typed: DataFrame) -> DataFrame:
    """Return the report count, version count and conflicting fields of each duplicated flight."""
    candidates = prefilter_reports(typed.filter(flight.has_flight_id()), count("*") > 1)
    versions = candidates.groupBy("flight_id", *FLIGHT_FIELDS).count()
    # Wrap each field in a struct so that nulls compare like any other value.
    conflicts = [
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in FLIGHT_FIELDS
    ]
    per_flight = versions.groupBy("flight_id").agg(
        F.sum("count").alias("reports"),
        count("*").alias("versions"),
        concat_ws(", ", *conflicts).alias("conflicting_fields"),
        F.min("delay_min").alias("min_delay_min"),
        F.max("delay_min").alias("max_delay_min"),
    )
    return per_flight.filter(col("reports") > 1)


def parse_failures(bronze: DataFrame) -> DataFrame:
    """Count the values in each source column that are blank, unparseable or altered by cleaning."""
    profiles = []
    for name in REPORT_COLUMNS:
        text = col(name)
        blank = parsing.is_blank(text)
        unparseable, altered = _parse_failure_flags(name, text)
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("total_rows"),
                count_if(blank).alias("blank_rows"),
                count_if(~blank & unparseable).alias("unreadable_rows"),
                count_if(~blank & altered).alias("altered_rows"),
            )
        )
    return bronze.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, daily: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Reconcile row and passenger counts across the stored layers for each flight date."""
    scheduled_date = parsing.parse_timestamp(col("scheduled_dep")).cast("date")
    layers = [
        bronze.select(scheduled_date.alias("flight_date"), lit(1).alias("bronze_rows")),
        silver.selectExpr(
            "flight_date", "1 AS silver_rows", "pax_count AS silver_passengers"
        ),
        daily.selectExpr(
            "flight_date",
            "scheduled_flights AS daily_flights",
            "passenger_count AS daily_passengers",
        ),
        hourly.selectExpr(
            "flight_date",
            "scheduled_flights AS hourly_flights",
            "passenger_throughput AS hourly_passengers",
        ),
    ]
    flight_columns = ("silver_rows", "daily_flights", "hourly_flights")
    passenger_columns = ("silver_passengers", "daily_passengers", "hourly_passengers")
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), layers
    )
    per_date = combined.groupBy("flight_date").agg(
        *(
            total(name).alias(name)
            for name in ("bronze_rows", *flight_columns, *passenger_columns)
        )
    )
    return per_date.select(
        "flight_date",
        "bronze_rows",
        "silver_rows",
        (col("bronze_rows") - col("silver_rows")).alias("removed_rows"),
        "daily_flights",
        "hourly_flights",
        *passenger_columns,
        (_all_equal(*flight_columns) & _all_equal(*passenger_columns)).alias(
            "balanced"
        ),
    )


def arrival_lags(feed: DataFrame) -> DataFrame:
    """Count reports by whole hours from scheduled departure to delivery, with cumulative shares."""
    scheduled = parsing.parse_timestamp(col("scheduled_dep"))
    lag = floor(hours_between(scheduled, col("delivered_at")))
    lags = feed.groupBy(lag.alias("lag_hours")).agg(count("*").alias("reports"))
    has_lag = isnotnull("lag_hours")
    cumulative = with_running_total(
        lags, [asc("lag_hours")], when(has_lag, col("reports"))
    )
    share = when(has_lag, safe_divide("running_total", "grand_total"))
    return cumulative.select("lag_hours", "reports", share.alias("cumulative_share"))


def find_inconsistent_flights(
    flights: DataFrame, on_time_minutes: int = flight.ON_TIME_MINUTES
) -> DataFrame:
    """Return stored flights whose timestamps, delay and status are inconsistent."""
    status = col("status")
    computed_delay = minutes_between(col("scheduled_dep_ts"), col("actual_dep_ts"))
    wrong_status = when(flight.is_delayed(on_time_minutes), flight.ON_TIME).otherwise(
        flight.DELAYED
    )
    is_known_status = status.isin(flight.ON_TIME, flight.DELAYED, flight.CANCELLED)
    checks = {
        "delay_mismatch": (F.abs(computed_delay - col("delay_min")) >= 1).eqNullSafe(
            True
        ),
        "status_mismatch": status.eqNullSafe(wrong_status),
        "cancelled_but_departed": flight.is_cancelled() & isnotnull("actual_dep_ts"),
        "unknown_status": ~is_known_status.eqNullSafe(True),
    }
    audited = flights.withColumns({"clock_delay_min": computed_delay, **checks})
    return audited.filter(" OR ".join(checks)).select(
        "flight_id", "delay_min", "status", "clock_delay_min", *checks
    )


def prefilter_reports(typed: DataFrame, having: Column) -> DataFrame:
    """Return all reports for flights that meet an aggregate condition, allowing false positives.

    Most flights have a single valid report. Only a hash of the id is shuffled to filter them out,
    so ``having`` must stay true if a hash collision merges two flights. The matching hashes are
    materialized so that Spark broadcasts them if they are few, or else splits skewed partitions.
    """
    hashed = typed.withColumn("id_hash", xxhash64("flight_id"))
    matching = (
        hashed.groupBy("id_hash").agg(having.alias("is_wanted")).filter("is_wanted")
    )
    matching_hashes = materialize(matching.select("id_hash"), "wanted-flights")
    return hashed.join(matching_hashes, "id_hash", "semi").drop("id_hash")


def _parse_failure_flags(name: str, text: Column) -> tuple[Column, Column]:
    """Return flags for whether a column value is unparseable and whether cleaning alters it."""
    always_false = lit(False)
    if name in ("scheduled_dep", "actual_dep"):
        return parsing.parse_timestamp(text).isNull(), always_false
    if name in ("delay_min", "pax_count"):
        number = parsing.parse_integer(text)
        return number.isNull(), number.cast("string") != text
    clean = parsing.clean_id if name == "flight_id" else parsing.clean_code
    return always_false, clean(text) != text


def _all_equal(*names: str) -> Column:
    return least(*names) == greatest(*names)
