"""The 19 data quality checks for Bronze, Silver and Gold, and the quality gate that enforces them.

Metrics are computed in two steps. A layer's ``tallies`` are per-row integer counters that can be
pre-aggregated at any grain; its ``measures`` turn their totals into one metric per check. A layer's
checks are therefore a single aggregation, which can be observed while its table is written.
"""

import operator
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct

from tarmac.config import DEFAULT_THRESHOLDS, Limits
from tarmac.functions.flights import has_required_keys
from tarmac.functions.parsing import is_blank
from tarmac.functions.stats import safe_divide, total
from tarmac.operators.bronze import missing_columns, with_required_columns
from tarmac.operators.silver import deduplicate_flights, clean_and_cast
from tarmac.schemas import REPORT_COLUMNS

ERROR = "ERROR"
INFO = "INFO"

# The names under which checks are logged.
REQUIRED_COLUMNS = "required_columns_present"
BRONZE_ROWS = "bronze_row_count_positive"
ROW_DIFFERENCE = "silver_to_bronze_row_difference_rate"
DUPLICATES = "duplicates_removed"
DAILY_ROWS = "daily_route_row_count_positive"
HOURLY_ROWS = "hourly_volume_row_count_positive"
NULL_AVERAGES = "daily_avg_delay_null_rate"
FRESHNESS = "silver_to_gold_freshness_minutes"
ANOMALIES = "delay_anomaly_count"
BLANK_RATE_CHECKS = {
    "flight_id": "flight_id_null_rate",
    "origin": "origin_null_rate",
    "dest": "destination_null_rate",
}
REQUIRED_FIELDS = (
    "flight_id",
    "origin",
    "dest",
    "scheduled_dep_ts",
    "delay_min",
    "status",
    "pax_count",
)
NULL_RATE_CHECKS = {column: f"{column}_null_rate" for column in REQUIRED_FIELDS}

Number = float | Column


class CheckResult(NamedTuple):
    """The result of a single quality check."""

    stage: str
    check_name: str
    check_value: float
    threshold: float
    passed: bool
    severity: str


class QualityGateError(AssertionError):
    """One or more checks of severity ERROR failed. They are logged before this is raised."""

    def __init__(self, failed: list[CheckResult]):
        names = ", ".join(f"{check.stage}.{check.check_name}" for check in failed)
        super().__init__(f"Quality gate closed by {names}")
        self.failed = failed


@dataclass(frozen=True)
class CheckRule:
    """A threshold rule for one metric. Without ``compare``, the check is informational only.

    ``limit`` is a number, or a function of the run's settings. Values and settings may be numbers
    or columns, so the same rule can evaluate a single run or a DataFrame of settings documents.
    """

    name: str
    limit: float | Callable[[Any], Number]
    compare: Callable[[Number, Number], bool | Column] | None = None

    @property
    def severity(self) -> str:
        return ERROR if self.compare else INFO

    def threshold(self, settings: Mapping[str, float] | DataFrame) -> Number:
        return self.limit(settings) if callable(self.limit) else self.limit

    def passes(
        self, value: Number, settings: Mapping[str, float] | DataFrame
    ) -> bool | Column:
        return self.compare(value, self.threshold(settings)) if self.compare else True


@dataclass(frozen=True)
class LayerCheckSuite:
    """The counters, metric expressions and check rules for one layer."""

    stage: str
    tallies: Callable[[], dict[str, Column]]
    measures: Callable[[], list[Column]]
    rules: tuple[CheckRule, ...]

    def measure(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Compute the layer's metrics over all rows, or grouped by ``keys``."""
        return df.withColumns(self.tallies()).groupBy(*keys).agg(*self.measures())

    def observe(
        self, df: DataFrame, *extra_metrics: Column
    ) -> tuple[DataFrame, Observation]:
        """Attach an observation that collects the layer's metrics and ``extra_metrics`` on write.

        Do not shuffle afterwards: Spark counts a retried task once only in a job's final stage.
        """
        observation = Observation()
        observed_df = df.withColumns(self.tallies()).observe(
            observation, *self.measures(), *extra_metrics
        )
        return observed_df.select(*df.columns), observation

    def assess(self, metrics: Mapping[str, float], limits: Limits) -> list[CheckResult]:
        """Evaluate every check that has a value in ``metrics``."""
        settings = asdict(limits)
        return [
            CheckResult(
                self.stage,
                rule.name,
                float(metrics[rule.name]),
                float(rule.threshold(settings)),
                rule.passes(metrics[rule.name], settings),
                rule.severity,
            )
            for rule in self.rules
            if rule.name in metrics
        ]

    def outcomes(self, metrics: DataFrame | Column, limits: Limits) -> list[Column]:
        """Build one result struct per check from a row or struct of metrics (a lazy ``assess``)."""
        settings = asdict(limits)
        return [
            struct(
                lit(self.stage).alias("stage"),
                lit(rule.name).alias("check_name"),
                metrics[rule.name].cast("double").alias("check_value"),
                lit(float(rule.threshold(settings))).alias("threshold"),
                lit(rule.passes(metrics[rule.name], settings)).alias("passed"),
                lit(rule.severity).alias("severity"),
            )
            for rule in self.rules
        ]

    def report(self, metrics_df: DataFrame, limits: Limits) -> DataFrame:
        """Unpivot a row of metrics into one result row per check."""
        return metrics_df.select(inline(array(*self.outcomes(metrics_df, limits))))

    def all_pass(self, metrics_df: DataFrame, limits: Limits) -> Column:
        """Return whether a row of ``metrics_df`` passes every check for which it has a column."""
        conditions = (
            rule.passes(col(rule.name), asdict(limits))
            for rule in self.rules
            if rule.name in metrics_df.columns
        )
        return reduce(operator.and_, conditions, lit(True))


def failures(checks: Iterable[CheckResult]) -> list[CheckResult]:
    """Return the failed checks of severity ERROR."""
    return [check for check in checks if check.severity == ERROR and not check.passed]


def enforce_quality_gate(checks: Iterable[CheckResult]) -> None:
    """Raise ``QualityGateError`` if any check of severity ERROR failed."""
    if failed := failures(checks):
        raise QualityGateError(failed)


def bronze_checks(
    source_df: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the five Bronze checks on a source. A missing key column counts as entirely blank."""
    metrics_df = BRONZE.measure(with_required_columns(source_df))
    missing_count = lit(len(missing_columns(source_df)))
    return BRONZE.report(metrics_df.withColumn(REQUIRED_COLUMNS, missing_count), limits)


def silver_checks(
    bronze_df: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Clean and deduplicate the Bronze rows, then run the nine Silver checks on the result."""
    deduplicated_df = deduplicate_flights(
        clean_and_cast(bronze_df.select(*REPORT_COLUMNS))
    )
    return SILVER.report(SILVER.measure(deduplicated_df), limits)


def hourly_tallies() -> dict[str, Column]:
    """Return the counters for the hourly table, whose only check is its row count."""
    return {"hourly_rows": lit(1)}


def compute_bronze_metrics(totals: Mapping[str, int]) -> dict[str, float]:
    """Compute the Bronze metrics from counter totals. Missing totals default to 0."""
    counts = Counter(totals)
    rates = {
        name: _rate_from_totals(counts, f"blank_{key}", "bronze_rows")
        for key, name in BLANK_RATE_CHECKS.items()
    }
    return {REQUIRED_COLUMNS: 0, BRONZE_ROWS: counts["bronze_rows"], **rates}


def compute_silver_metrics(totals: Mapping[str, int]) -> dict[str, float]:
    """Compute the Silver metrics from counter totals."""
    counts = Counter(totals)
    counts["lost"] = counts["reports"] - counts["silver_rows"]
    return {
        "silver_rows": counts["silver_rows"],
        ROW_DIFFERENCE: _rate_from_totals(counts, "lost", "reports"),
        DUPLICATES: counts["reports"] - counts["flight_ids"],
        **{
            name: _rate_from_totals(counts, f"null_{key}", "silver_rows")
            for key, name in NULL_RATE_CHECKS.items()
        },
    }


def compute_gold_metrics(totals: Mapping[str, int]) -> dict[str, float]:
    """Compute the Gold metrics, except freshness, from the daily and hourly counter totals."""
    counts = Counter(totals)
    return {
        DAILY_ROWS: counts["daily_rows"],
        HOURLY_ROWS: counts["hourly_rows"],
        NULL_AVERAGES: _rate_from_totals(counts, "null_averages", "daily_rows"),
        ANOMALIES: counts["anomalies"],
    }


def _rate_from_totals(
    totals: Mapping[str, int], numerator: str, denominator: str
) -> float:
    return totals[numerator] / totals[denominator] if totals[denominator] else 1.0


def _rate_expr(numerator: str, denominator: str) -> Column:
    """Return the ratio of two summed counters, or 1 for an empty table so that its checks fail."""
    return safe_divide(F.sum(numerator), F.sum(denominator), empty=1.0)


def _bronze_counters() -> dict[str, Column]:
    blank_flags = {
        f"blank_{column}": is_blank(col(column)).cast("int")
        for column in BLANK_RATE_CHECKS
    }
    return {"bronze_rows": lit(1), **blank_flags}


def _bronze_metric_exprs() -> list[Column]:
    rates = [
        _rate_expr(f"blank_{key}", "bronze_rows").alias(name)
        for key, name in BLANK_RATE_CHECKS.items()
    ]
    return [total("bronze_rows").alias(BRONZE_ROWS), *rates]


def _silver_counters() -> dict[str, Column]:
    """Return the counters for deduplicated records, before rows with missing keys are dropped."""
    is_valid = has_required_keys()
    null_flags = {
        f"null_{column}": (is_valid & isnull(column)).cast("int")
        for column in NULL_RATE_CHECKS
    }
    return {
        "reports": col("reports"),
        "flight_ids": lit(1),
        "silver_rows": is_valid.cast("int"),
        **null_flags,
    }


def _silver_metric_exprs() -> list[Column]:
    report_count = total("reports")
    valid_count = total("silver_rows")
    rates = [
        _rate_expr(f"null_{key}", "silver_rows").alias(name)
        for key, name in NULL_RATE_CHECKS.items()
    ]
    return [
        valid_count.alias("silver_rows"),
        safe_divide(report_count - valid_count, report_count, empty=1.0).alias(
            ROW_DIFFERENCE
        ),
        (report_count - total("flight_ids")).alias(DUPLICATES),
        *rates,
    ]


def _gold_counters() -> dict[str, Column]:
    """Return the daily table's counters. Hourly rows and freshness come from their own tables."""
    return {
        "daily_rows": lit(1),
        "null_averages": isnull("avg_delay_min").cast("int"),
        "anomalies": col("delay_anomaly_flag").cast("int"),
    }


def _gold_metric_exprs() -> list[Column]:
    return [
        total("daily_rows").alias(DAILY_ROWS),
        _rate_expr("null_averages", "daily_rows").alias(NULL_AVERAGES),
        total("anomalies").alias(ANOMALIES),
    ]


def _max_row_difference(settings: Mapping[str, float] | DataFrame) -> Number:
    """Return the maximum row loss rate, rounded so that 1 - 0.9 is 0.1 and not just below."""
    max_rate = 1 - settings["min_silver_to_bronze_row_ratio"]
    return (
        F.round(max_rate, 12) if isinstance(max_rate, Column) else round(max_rate, 12)
    )


_max_null_rate = operator.itemgetter("max_null_rate")

BRONZE = LayerCheckSuite(
    "bronze",
    _bronze_counters,
    _bronze_metric_exprs,
    (
        CheckRule(REQUIRED_COLUMNS, 0, operator.le),
        CheckRule(BRONZE_ROWS, 1, operator.ge),
        *(
            CheckRule(name, _max_null_rate, operator.lt)
            for name in BLANK_RATE_CHECKS.values()
        ),
    ),
)
SILVER = LayerCheckSuite(
    "silver",
    _silver_counters,
    _silver_metric_exprs,
    (
        CheckRule(ROW_DIFFERENCE, _max_row_difference, operator.le),
        CheckRule(DUPLICATES, 0),
        *(
            CheckRule(name, _max_null_rate, operator.lt)
            for name in NULL_RATE_CHECKS.values()
        ),
    ),
)
GOLD = LayerCheckSuite(
    "gold",
    _gold_counters,
    _gold_metric_exprs,
    (
        CheckRule(DAILY_ROWS, 1, operator.ge),
        CheckRule(HOURLY_ROWS, 1, operator.ge),
        CheckRule(NULL_AVERAGES, _max_null_rate, operator.lt),
        CheckRule(
            FRESHNESS, operator.itemgetter("max_gold_freshness_minutes"), operator.lt
        ),
        CheckRule(ANOMALIES, operator.itemgetter("z_score_threshold")),
    ),
)
LAYERS = (BRONZE, SILVER, GOLD)
