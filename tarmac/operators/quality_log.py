"""Reports on the quality log: failed runs, pass rates, latest results, incidents and drift.

A retried append can write a record twice, so exact duplicates are counted once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    lower,
    replace,
    sort_array,
    struct,
    unix_date,
    when,
)

from tarmac.functions.clock import hour_start
from tarmac.functions.stats import safe_divide
from tarmac.operators.checks import ERROR

CHECK_KEYS = ("stage", "check_name")
# Layer prefixes that some runs add to check names.
LAYER_PREFIXES = ("Bronze ", "Silver ", "Gold ")


def is_blocking() -> Column:
    """True if the logged result is an error-severity failure, which fails its quality gate."""
    return ~col("passed") & (col("severity") == ERROR)


def display_name() -> Column:
    """Return the check name with any layer names removed."""
    name = col("check_name")
    for prefix in LAYER_PREFIXES:
        name = replace(name, lit(prefix))
    return name


def display_type() -> Column:
    """Infer the display format from the check name: percent, minutes or count."""
    name = lower("check_name")
    return (
        when(name.rlike("rate|difference"), "percent")
        .when(name.contains("freshness"), "minutes")
        .otherwise("count")
    )


def failed_runs(log: DataFrame) -> DataFrame:
    """Return each run and stage that failed a quality gate, with its blocking check names."""
    per_check = log.groupBy("run_id", *CHECK_KEYS).agg(
        F.min(when(is_blocking(), col("checked_at"))).alias("failed_at")
    )
    failed_name = when(isnotnull("failed_at"), col("check_name"))
    runs = per_check.groupBy("run_id", "stage").agg(
        array_join(sort_array(collect_list(failed_name)), ", ").alias("failed_checks"),
        count("failed_at").alias("failed_count"),
        count("*").alias("checks"),
        F.min("failed_at").alias("first_failed_at"),
    )
    return runs.filter(col("failed_count") > 0)


def scorecard(log: DataFrame) -> DataFrame:
    """Compute check pass rates by date and stage; a null in either column marks a total row."""
    records = log.distinct().withColumn("check_date", _check_date())
    counts = records.cube("check_date", "stage").agg(
        count("*").alias("checks"), count_if("passed").alias("checks_passed")
    )
    return counts.withColumn("pass_rate", safe_divide("checks_passed", "checks"))


def latest_results(log: DataFrame) -> DataFrame:
    """Return each check's latest record, formatted for display. Timestamp ties prefer failures."""
    failed = ~col("passed")
    sortable_record = struct(
        "checked_at", failed, "run_id", "check_value", "threshold", "passed"
    )
    latest = log.groupBy(*CHECK_KEYS).agg(F.max(sortable_record).alias("record"))
    return latest.select(
        *CHECK_KEYS,
        display_name().alias("display_name"),
        display_type().alias("display_type"),
        _finite_or_null(col("record.check_value")).alias("check_value"),
        _finite_or_null(col("record.threshold")).alias("threshold"),
        "record.passed",
        "record.checked_at",
    )


def failure_streaks(log: DataFrame) -> DataFrame:
    """Return each check's streaks of consecutive failures and their recovery times.

    Failures are grouped by the next passing result; on timestamp ties, failures sort first. The
    next pass is looked up within the failure's hour, falling back to the earliest pass in a later
    hour, so no task has to sort the full history of a high-volume check.
    """
    failed = ~col("passed")
    per_timestamp = log.groupBy(*CHECK_KEYS, "checked_at").agg(
        count_distinct(when(failed, struct(*log.columns))).alias("failures"),
        F.min(when(~failed, col("checked_at"))).alias("passed_at"),
    )
    hour_keys = [*CHECK_KEYS, "hour"]
    rest_of_hour_window = Window.partitionBy(*hour_keys).orderBy(desc("checked_at"))
    failed_at = when(col("failures") > 0, col("checked_at"))
    partial_streaks = (
        per_timestamp.withColumn("hour", hour_start(col("checked_at")))
        .withColumn("recovered_at", F.min("passed_at").over(rest_of_hour_window))
        .groupBy(*hour_keys, "recovered_at")
        .agg(*_streak_aggregates(failed_at, failed_at))
        .filter(col("failures") > 0)
    )

    hourly_first_passes = log.groupBy(
        *CHECK_KEYS, hour_start(col("checked_at")).alias("hour")
    ).agg(F.min(when(~failed, col("checked_at"))).alias("first_pass"))
    later_hours_window = (
        Window.partitionBy(*CHECK_KEYS)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_passes = hourly_first_passes.select(
        *hour_keys, F.min("first_pass").over(later_hours_window).alias("next_pass")
    )
    return (
        partial_streaks.join(next_passes, hour_keys)
        .groupBy(
            *CHECK_KEYS, coalesce("recovered_at", "next_pass").alias("recovered_at")
        )
        .agg(*_streak_aggregates(col("started_at"), col("last_failed_at")))
        .select(*CHECK_KEYS, "started_at", "last_failed_at", "failures", "recovered_at")
    )


def metric_drift(log: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each check's daily mean with its mean over the preceding calendar days."""
    records = log.filter(isnotnull(_finite_or_null(col("check_value")))).distinct()
    daily_totals = records.groupBy(*CHECK_KEYS, _check_date().alias("check_date")).agg(
        count("*").alias("records"), F.sum("check_value").alias("value_sum")
    )
    date_window = Window.partitionBy(*CHECK_KEYS).orderBy(unix_date("check_date"))
    baseline_window = date_window.rangeBetween(-baseline_days, -1)
    baseline = safe_divide(
        F.sum("value_sum").over(baseline_window), F.sum("records").over(baseline_window)
    )
    return daily_totals.select(
        *CHECK_KEYS,
        "check_date",
        "records",
        safe_divide("value_sum", "records").alias("mean_value"),
        baseline.alias("baseline_value"),
    ).withColumn("drift_ratio", safe_divide("mean_value", "baseline_value"))


def _check_date() -> Column:
    return col("checked_at").cast("date")


def _finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN with null. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def _streak_aggregates(first_failed_at: Column, last_failed_at: Column) -> list[Column]:
    return [
        F.min(first_failed_at).alias("started_at"),
        F.max(last_failed_at).alias("last_failed_at"),
        F.sum("failures").alias("failures"),
    ]
