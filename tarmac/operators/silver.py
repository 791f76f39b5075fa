"""Silver layer: clean, cast and deduplicate reports to one record per flight."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit, row_number, struct

from tarmac.functions import flights
from tarmac.functions.flights import ON_TIME_MINUTES
from tarmac.functions.parsing import (
    clean_code,
    clean_id,
    parse_timestamp,
    parse_integer,
)
from tarmac.schemas import FLIGHT_FIELDS, REPORT_COLUMNS, TYPED_COLUMNS

# Deduplication keeps each flight's highest-ranked report by these columns; nulls rank lowest. The
# first three columns are the business rule. The rest are tie-breakers that make the result
# independent of the order in which reports arrive.
DEDUP_ORDER_COLUMNS = (
    "actual_dep_ts",
    "delay_min",
    "pax_count",
    "status",
    "origin",
    "dest",
    "scheduled_dep_ts",
)
LINEAGE_COLUMNS = ("source_file", "bronze_loaded_at")


def clean_and_cast(bronze: DataFrame) -> DataFrame:
    """Clean and cast the eight report fields. No rows are dropped; other columns pass through."""
    return bronze.select(
        clean_id(col("flight_id")).alias("flight_id"),
        clean_code(col("origin")).alias("origin"),
        clean_code(col("dest")).alias("dest"),
        parse_timestamp(col("scheduled_dep")).alias("scheduled_dep_ts"),
        parse_timestamp(col("actual_dep")).alias("actual_dep_ts"),
        coalesce(parse_integer(col("delay_min")), lit(0)).alias("delay_min"),
        clean_code(col("status")).alias("status"),
        parse_integer(col("pax_count")).alias("pax_count"),
        *(name for name in bronze.columns if name not in REPORT_COLUMNS),
    )


def deduplicate_flights(typed_reports: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the highest-ranked record and ``reports`` count per ``flight_id``, blank IDs included.

    Using ``max`` allows partial aggregation before the shuffle, so a report resent millions of
    times shuffles only one row per task. Additional ``aggregates`` over a flight's reports are
    computed in the same pass. ``LINEAGE_COLUMNS`` are preserved if present.
    """
    lineage_cols = [name for name in LINEAGE_COLUMNS if name in typed_reports.columns]
    per_flight = typed_reports.groupBy("flight_id").agg(
        F.max(struct(*DEDUP_ORDER_COLUMNS, *lineage_cols)).alias("best"),
        count("*").alias("reports"),
        *aggregates,
    )
    record_cols = [f"best.{name}" for name in (*FLIGHT_FIELDS, *lineage_cols)]
    return per_flight.select("flight_id", *record_cols, *per_flight.columns[2:])


def silver_rows(
    deduplicated: DataFrame, on_time_minutes: int = ON_TIME_MINUTES
) -> DataFrame:
    """Keep deduplicated records with all required keys, and add the date and delay classes.

    Keys are validated after deduplication: if the highest-ranked record has no origin, the flight
    is dropped instead of falling back to a stale report.
    """
    valid_records = deduplicated.filter(flights.has_required_keys()).select(
        *TYPED_COLUMNS, "bronze_loaded_at"
    )
    return with_delay_classes(valid_records, on_time_minutes)


def with_delay_classes(
    records: DataFrame, on_time_minutes: int = ON_TIME_MINUTES
) -> DataFrame:
    """Add Silver's derived columns: ``flight_date``, ``delay_flag`` and ``delay_bucket``."""
    return records.withColumns(
        {
            "flight_date": flights.flight_date(),
            "delay_flag": flights.is_delayed(on_time_minutes),
            "delay_bucket": flights.delay_bucket(on_time_minutes),
        }
    )


def build_flight_versions(typed_reports: DataFrame) -> DataFrame:
    """Build each flight's SCD Type 2 history, with versions valid from their Bronze load time.

    Reports are first deduplicated per flight and load, so each window partition has one row per
    load regardless of resends. Duplicate and lower-ranked reports don't create a new version.
    """
    per_load = (
        typed_reports.filter(flights.has_flight_id())
        .groupBy("flight_id", col("bronze_loaded_at").alias("valid_from"))
        .agg(F.max(struct(*DEDUP_ORDER_COLUMNS)).alias("record"))
    )
    load_window = Window.partitionBy("flight_id").orderBy("valid_from")
    previous_max = F.max("record").over(
        load_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_version = coalesce(col("record") > previous_max, lit(True))
    return (
        per_load.withColumn("improves", is_new_version)
        .filter("improves")
        .select(
            "flight_id",
            *(f"record.{name}" for name in FLIGHT_FIELDS),
            row_number().over(load_window).alias("version"),
            "valid_from",
            lead("valid_from").over(load_window).alias("valid_to"),
        )
        .withColumn("in_silver", flights.has_route())
    )


def rebuild_silver_as_of(bronze: DataFrame, as_of_ts: Column) -> DataFrame:
    """Rebuild the Silver snapshot at ``as_of_ts`` from the Bronze rows loaded up to that time."""
    loaded = bronze.filter(col("bronze_loaded_at") <= as_of_ts).select(*REPORT_COLUMNS)
    deduplicated = deduplicate_flights(clean_and_cast(loaded))
    return deduplicated.filter(flights.has_required_keys()).select(
        "flight_id", *FLIGHT_FIELDS
    )


def get_flights_as_of(versions: DataFrame, as_of_ts: Column) -> DataFrame:
    """Return the Silver snapshot at ``as_of_ts`` from the output of ``build_flight_versions``."""
    still_valid = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    current = versions.filter(
        col("in_silver") & (col("valid_from") <= as_of_ts) & still_valid
    )
    return current.select("flight_id", *FLIGHT_FIELDS)
