"""Tests for data quality checks and the quality gate."""

import pytest

from tarmac.config import DEFAULT_THRESHOLDS, Limits
from tarmac.operators import checks
from tarmac.operators.checks import BRONZE, GOLD, SILVER, QualityGateError
from tests.support import make_bronze_df, report, values


@pytest.mark.parametrize(
    "layer, name, passing, failing",
    [
        (BRONZE, checks.REQUIRED_COLUMNS, 0, 1),
        (BRONZE, checks.BRONZE_ROWS, 1, 0),
        *((BRONZE, name, 0.0099, 0.01) for name in checks.BLANK_RATE_CHECKS.values()),
        (SILVER, checks.ROW_DIFFERENCE, 0.05, 0.0501),
        *((SILVER, name, 0.0099, 0.01) for name in checks.NULL_RATE_CHECKS.values()),
        (GOLD, checks.DAILY_ROWS, 1, 0),
        (GOLD, checks.HOURLY_ROWS, 1, 0),
        (GOLD, checks.NULL_AVERAGES, 0.0099, 0.01),
        (GOLD, checks.FRESHNESS, 59.9, 60),
    ],
)
def test_each_error_check_fails_quality_gate_at_threshold(
    layer, name, passing, failing
):
    checks.enforce_quality_gate(layer.assess({name: passing}, DEFAULT_THRESHOLDS))
    with pytest.raises(QualityGateError, match=f"{layer.stage}.{name}"):
        checks.enforce_quality_gate(layer.assess({name: failing}, DEFAULT_THRESHOLDS))


@pytest.mark.parametrize(
    "layer, name", [(SILVER, checks.DUPLICATES), (GOLD, checks.ANOMALIES)]
)
def test_informational_checks_always_pass(layer, name):
    [check] = layer.assess({name: 10**9}, DEFAULT_THRESHOLDS)
    assert (check.passed, check.severity) == (True, "INFO")


def test_row_loss_exactly_at_threshold_passes():
    thresholds = Limits(min_silver_to_bronze_row_ratio=0.9)
    [check] = SILVER.assess({checks.ROW_DIFFERENCE: 0.1}, thresholds)
    assert (check.threshold, check.passed) == (0.1, True)


def test_bronze_checks_run_on_source_with_missing_columns(spark):
    source_df = (
        make_bronze_df(spark, [report()])
        .drop("status")
        .withColumnRenamed("dest", "DEST")
    )
    failed_df = checks.bronze_checks(source_df).filter("NOT passed")
    assert values(failed_df, "check_name", "check_value") == [
        ("destination_null_rate", 1),
        ("required_columns_present", 2),
    ]
