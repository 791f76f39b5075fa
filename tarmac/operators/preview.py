"""Compute Bronze, Silver and Gold in a single pass over a source, without persisting them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tarmac.config import DEFAULT_THRESHOLDS, Limits
from tarmac.functions.flights import has_required_keys
from tarmac.functions.stats import sum_columns, total
from tarmac.operators import checks, gold
from tarmac.operators.bronze import missing_columns, with_required_columns
from tarmac.operators.silver import deduplicate_flights, clean_and_cast
from tarmac.schemas import REPORT_COLUMNS, ROUTE_DAY_KEY


class Preview:
    """Daily Gold rows computed from a source, with the counters for all 19 quality checks.

    Each layer's counters are summed in the next layer's aggregation. Records rejected by Silver
    stay in ``days`` with a null origin, which preserves their counters without affecting any real
    route. Each route-day tracks its hours in a bitmask, so hourly rows can be counted without
    building the hourly table.
    """

    def __init__(self, source: DataFrame, limits: Limits = DEFAULT_THRESHOLDS):
        self._missing_columns = len(missing_columns(source))
        bronze_counters = checks.BRONZE.tallies()
        silver_counters = checks.SILVER.tallies()
        gold_counters = {
            name: when(self.is_gold_row(), counter)
            for name, counter in {
                **checks.GOLD.tallies(),
                "hourly_rows": col("hours"),
            }.items()
        }
        self.tallies = (*bronze_counters, *silver_counters, *gold_counters)

        reports = with_required_columns(source).select(*REPORT_COLUMNS)
        deduplicated = deduplicate_flights(
            clean_and_cast(reports.withColumns(bronze_counters)),
            *sum_columns(*bronze_counters),
        )
        flights = deduplicated.withColumns(
            {**silver_counters, "origin": when(has_required_keys(), col("origin"))}
        )
        counter_sums = sum_columns(*gold.COUNTERS, *bronze_counters, *silver_counters)
        hour_count = expr(
            "bit_count(bit_or(1 << coalesce(scheduled_dep_hour, 24))) AS hours"
        )
        route_days = (
            gold.with_counters(flights, limits)
            .groupBy(*ROUTE_DAY_KEY)
            .agg(*counter_sums, hour_count)
        )
        self.days = gold.with_daily_measures(route_days, limits).withColumns(
            gold_counters
        )

    @staticmethod
    def is_gold_row() -> Column:
        """False for rows of ``days`` that only hold the counters of rejected records."""
        return isnotnull("origin")

    def measures(self) -> list[Column]:
        """Return aggregate expressions over ``days``: one struct of check values per stage.

        Silver is computed on the fly, so its freshness is always 0 minutes.
        """
        missing_count = lit(self._missing_columns).alias(checks.REQUIRED_COLUMNS)
        hourly_rows = total("hourly_rows").alias(checks.HOURLY_ROWS)
        freshness = lit(0.0).alias(checks.FRESHNESS)
        return [
            struct(missing_count, *checks.BRONZE.measures()).alias(checks.BRONZE.stage),
            struct(*checks.SILVER.measures()).alias(checks.SILVER.stage),
            struct(hourly_rows, freshness, *checks.GOLD.measures()).alias(
                checks.GOLD.stage
            ),
        ]


def preview_checks(source: DataFrame, limits: Limits = DEFAULT_THRESHOLDS) -> DataFrame:
    """Return one row per check for all three stages, even if an earlier quality gate would fail."""
    preview = Preview(source, limits)
    outcomes = [
        outcome
        for layer in checks.LAYERS
        for outcome in layer.outcomes(col(layer.stage), limits)
    ]
    return preview.days.agg(*preview.measures()).select(inline(array(*outcomes)))


def gate_outcomes(source: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the halting stage, failed checks and Gold anomaly count for each valid config.

    Check values don't depend on thresholds, so the source is read once for any number of
    configs. It is aggregated to a single row holding the check values and a histogram of the
    z-scores. The histogram size is bounded because scores have three decimals and are below the
    square root of a route's day count.
    """
    preview = Preview(source)
    by_score = preview.days.groupBy(F.abs("delay_z_score").alias("score")).agg(
        *sum_columns(*preview.tallies)
    )
    histogram = collect_list(struct("score", "daily_rows")).alias("histogram")
    metrics = by_score.agg(struct(*preview.measures(), histogram)).scalar()

    runs = configs.filter("valid").withColumn("measured", metrics)
    gates = array(*(_evaluate_gate(layer, runs) for layer in checks.LAYERS))
    first_failed_gate = get(F.filter(gates, lambda gate: gate["failed"] != ""), 0)
    anomaly_count = aggregate(
        F.filter(
            "measured.histogram",
            lambda bucket: bucket["score"] >= col("z_score_threshold"),
        ),
        lit(0).cast("bigint"),
        lambda acc, bucket: acc + coalesce(bucket["daily_rows"], lit(0)),
    )
    reaches_gold = isnull("halt") | (col("halt.stage") == checks.GOLD.stage)
    return runs.withColumn("halt", first_failed_gate).select(
        "config_id",
        col("halt.stage").alias("halted_stage"),
        coalesce("halt.failed", lit("")).alias("failed_checks"),
        when(reaches_gold, anomaly_count).alias("anomalies"),
    )


def _evaluate_gate(layer: checks.LayerCheckSuite, runs: DataFrame) -> Column:
    """Return the stage and its sorted failed checks, skipping freshness (unknown in advance)."""
    failed_checks = [
        when(~rule.passes(col(f"measured.{layer.stage}.{rule.name}"), runs), rule.name)
        for rule in sorted(layer.rules, key=lambda rule: rule.name)
        if rule.severity == checks.ERROR and rule.name != checks.FRESHNESS
    ]
    return struct(
        lit(layer.stage).alias("stage"), concat_ws(", ", *failed_checks).alias("failed")
    )
