"""Upsert new reports into stored Silver flights and derive the downstream changes.

A stored flight whose highest-ranked report lacks a key is soft-deleted (marked ``deleted``). It is
hidden from readers but still takes precedence over lower-ranked reports that arrive later, so the
merge result never depends on how the reports were batched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tarmac.config import DEFAULT_THRESHOLDS, Limits
from tarmac.functions.flights import has_required_keys
from tarmac.operators import checks, gold
from tarmac.operators.joins import join_null_safe
from tarmac.operators.silver import deduplicate_flights
from tarmac.schemas import FLIGHT_FIELDS, SILVER_SCHEMA, TYPED_COLUMNS

STORED_SCHEMA = f"{SILVER_SCHEMA}, total_reports bigint, deleted boolean"


def is_active() -> Column:
    """Return true for stored flights that are not soft-deleted."""
    return ~col("deleted")


def has_missing_keys() -> Column:
    """Match active flights that another writer stored without a key. The next merge deletes them."""
    return is_active() & ~has_required_keys()


def merge_reports(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the highest-ranked record of each flight with new reports, and the one it replaces.

    ``stored_df`` only needs to contain those flights and any with missing keys. Each record also
    has ``reports`` (the new report count), ``total_reports``, ``deleted``, the flight's ``previous``
    fields (null if it was absent or deleted) and the ``latest_load`` among its new reports.
    """
    record_cols = (*TYPED_COLUMNS, "bronze_loaded_at")
    old_df = stored_df.select(
        *record_cols,
        coalesce("total_reports", lit(1)).alias("old_reports"),
        _previous_record(),
    )
    new_df = updates_df.select(
        *record_cols, col("bronze_loaded_at").alias("latest_load")
    )
    deduplicated_df = deduplicate_flights(
        new_df.unionByName(old_df, allowMissingColumns=True),
        count("latest_load").alias("new_reports"),
        *(
            F.max(name).alias(name)
            for name in ("old_reports", "previous", "latest_load")
        ),
    )
    is_affected = (col("new_reports") > 0) | (
        isnotnull("previous") & ~has_required_keys()
    )
    return deduplicated_df.filter(is_affected).select(
        *record_cols,
        col("new_reports").alias("reports"),
        (col("new_reports") + coalesce("old_reports", lit(0))).alias("total_reports"),
        (~has_required_keys()).alias("deleted"),
        "previous",
        "latest_load",
    )


def recompute_flights(stored_df: DataFrame, remaining_df: DataFrame) -> DataFrame:
    """Rebuild stored flights from all their remaining reports, in the ``merge_reports`` schema.

    A flight with none left is deleted and has zero ``total_reports``. Removed reports are counted
    as a negative delta in ``reports``.
    """
    old_df = stored_df.select(
        "flight_id", col("total_reports").alias("old_reports"), _previous_record()
    )
    total_reports = coalesce("reports", lit(0))
    return join_null_safe(
        old_df, deduplicate_flights(remaining_df), ["flight_id"], "left"
    ).select(
        *TYPED_COLUMNS,
        "bronze_loaded_at",
        (total_reports - col("old_reports")).alias("reports"),
        total_reports.alias("total_reports"),
        (~has_required_keys()).alias("deleted"),
        "previous",
        lit(None).cast("timestamp_ntz").alias("latest_load"),
    )


def with_merge_metadata(flights_df: DataFrame) -> DataFrame:
    """Add merge metadata to plain Silver rows, treating each as newly inserted from one report."""
    report_count = lit(1).cast("bigint")
    null_record = when(lit(False), struct(*FLIGHT_FIELDS))
    return flights_df.withColumns(
        {
            "reports": report_count,
            "total_reports": report_count,
            "deleted": lit(False),
            "previous": null_record,
        }
    )


def contested(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the merge candidates: stored flights with new reports or missing keys."""
    return (
        _flag_reported_flights(stored_df, updates_df)
        .filter(col("reported") | has_missing_keys())
        .drop("reported")
    )


def contested_keys(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the ID and date of each merge candidate, and whether it was ``reported`` again."""
    keys_df = stored_df.select(
        "flight_id", "flight_date", has_missing_keys().alias("keyless")
    )
    return (
        _flag_reported_flights(keys_df, updates_df)
        .filter("reported or keyless")
        .drop("keyless")
    )


def dry_run_merge(silver_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Preview the result of ``merge_reports`` on a plain Silver table without modifying it."""
    return merge_reports(
        contested(with_merge_metadata(silver_df), updates_df), updates_df
    )


def counter_deltas() -> dict[str, Column]:
    """Return a merged flight's delta for each Silver quality counter."""

    def flag_delta(before: Column, after: Column) -> Column:
        return after.cast("int") - before.cast("int")

    was_active = isnotnull("previous")
    total_reports = col("total_reports")
    null_deltas = {
        f"null_{name}": flag_delta(
            was_active & isnull(f"previous.{name}"), is_active() & isnull(name)
        )
        for name in checks.REQUIRED_FIELDS
        if name in FLIGHT_FIELDS
    }
    return {
        "reports": col("reports"),
        "flight_ids": flag_delta(total_reports > col("reports"), total_reports > 0),
        "silver_rows": flag_delta(was_active, is_active()),
        **null_deltas,
    }


def flight_changes(merged_df: DataFrame) -> DataFrame:
    """Return each inserted, updated or deleted flight with its old and new route, date and delay."""
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return _changed(merged_df).select(
        "flight_id", change_type.alias("change_type"), *_side("old"), *_side("new")
    )


def counter_changes(
    merged_df: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return signed deltas for the Gold counters: old records are subtracted, new ones added."""
    stacked_df = _changed(merged_df).selectExpr(
        "stack(2, old, -1L, new, 1L) AS (record, sign)"
    )
    flights_df = stacked_df.filter(isnotnull("record")).select("record.*", "sign")
    return gold.with_counters(flights_df, limits).withColumns(
        {name: col(name) * col("sign") for name in gold.COUNTERS}
    )


def _flag_reported_flights(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    reported_ids_df = (
        updates_df.select("flight_id").distinct().withColumn("reported", lit(True))
    )
    return join_null_safe(stored_df, reported_ids_df, ["flight_id"], "left")


def _previous_record() -> Column:
    return when(is_active(), struct(*FLIGHT_FIELDS)).alias("previous")


def _changed(merged_df: DataFrame) -> DataFrame:
    """Return flights whose active record changed. A new source file alone is not a change."""
    versions_df = merged_df.select(
        "flight_id",
        col("previous").alias("old"),
        when(is_active(), struct(*FLIGHT_FIELDS)).alias("new"),
    )
    return versions_df.filter(~col("old").eqNullSafe(col("new")))


def _side(name: str) -> list[Column]:
    record = col(name)
    return [
        record["origin"].alias(f"{name}_origin"),
        record["dest"].alias(f"{name}_dest"),
        record["scheduled_dep_ts"].cast("date").alias(f"{name}_flight_date"),
        record["delay_min"].alias(f"{name}_delay_min"),
    ]
