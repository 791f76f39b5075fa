"""Tests for loading and validating the config file."""

import json

import pytest

from tarmac.config import InvalidConfigError, Limits, RunConfig, TableNames, load_config


def test_config_round_trips_through_json(spark, tmp_path):
    config = RunConfig(
        "in.csv", TableNames(*"bsdhl"), Limits(0.2, 0.5, 5, 2.5, 0), {"sep": ";"}
    )
    path = tmp_path / "settings.json"
    path.write_text(config.to_json())
    assert load_config(spark, str(path)) == config


def test_error_lists_every_missing_or_invalid_key(spark, tmp_path):
    raw_config = json.loads(RunConfig("in.csv").to_json())
    del raw_config["tables"]["silver"]
    raw_config["on_time_delay_threshold_minutes"] = "fifteen"
    path = tmp_path / "settings.json"
    path.write_text(json.dumps(raw_config))
    with pytest.raises(
        InvalidConfigError, match=": tables.silver, on_time_delay_threshold_"
    ):
        load_config(spark, str(path))


# The malformed documents are synthetic.
@pytest.mark.parametrize("text", ["", "[]", '{"source_csv_path": "in'])
def test_rejects_config_that_is_not_a_json_object(spark, tmp_path, text):
    path = tmp_path / "settings.json"
    path.write_text(text)
    with pytest.raises(InvalidConfigError):
        load_config(spark, str(path))
