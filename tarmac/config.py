"""Run configuration, loaded and validated from JSON documents."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    rint,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from tarmac.functions.flights import ON_TIME_MINUTES
from tarmac.sources.csv import read_csv


class InvalidConfigError(ValueError):
    """Raised when a config is not valid JSON, or a setting is missing or has the wrong type."""


@dataclass(frozen=True)
class TableNames:
    """Names of the five lakehouse tables."""

    bronze: str = "bronze_flights"
    silver: str = "silver_flights"
    daily: str = "gold_daily_route_performance"
    hourly: str = "gold_hourly_volume"
    log: str = "quality_log"


@dataclass(frozen=True)
class Limits:
    """Thresholds for quality checks, anomaly detection and on-time performance."""

    max_null_rate: float = 0.01
    min_silver_to_bronze_row_ratio: float = 0.95
    max_gold_freshness_minutes: float = 60.0
    z_score_threshold: float = 3.0
    on_time_delay_threshold_minutes: int = ON_TIME_MINUTES


DEFAULT_TABLES = TableNames()
DEFAULT_THRESHOLDS = Limits()

# Required settings as (column name, JSON path, data type).
SETTINGS = (
    ("source_csv_path", "source_csv_path", "string"),
    ("bronze_table", "tables.bronze", "string"),
    ("silver_table", "tables.silver", "string"),
    ("daily_table", "tables.gold_daily_route_performance", "string"),
    ("hourly_table", "tables.gold_hourly_volume", "string"),
    ("log_table", "tables.quality_log", "string"),
    ("max_null_rate", "quality_thresholds.max_null_rate", "double"),
    (
        "min_silver_to_bronze_row_ratio",
        "quality_thresholds.min_silver_to_bronze_row_ratio",
        "double",
    ),
    (
        "max_gold_freshness_minutes",
        "quality_thresholds.max_gold_freshness_minutes",
        "double",
    ),
    ("z_score_threshold", "quality_thresholds.z_score_threshold", "double"),
    ("on_time_delay_threshold_minutes", "on_time_delay_threshold_minutes", "int"),
)

DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)\z"
END_MARKER = "end of document"


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a pipeline run. ``source_options`` are passed to Spark's CSV reader."""

    source_csv_path: str
    tables: TableNames = DEFAULT_TABLES
    limits: Limits = DEFAULT_THRESHOLDS
    source_options: Mapping[str, str] = field(default_factory=dict)

    def read_source(self, spark: SparkSession) -> DataFrame:
        """Read the source CSV with all columns as strings."""
        return read_csv(spark, self.source_csv_path, **self.source_options)

    def to_json(self) -> str:
        """Serialize to the JSON format that ``load_config`` reads."""
        values = {
            "source_csv_path": self.source_csv_path,
            **{f"{role}_table": name for role, name in asdict(self.tables).items()},
            **asdict(self.limits),
        }
        document = {}
        for name, json_path, _ in SETTINGS:
            section, _, key = json_path.rpartition(".")
            parent = document.setdefault(section, {}) if section else document
            parent[key] = values[name]
        return json.dumps(
            {**document, "source_options": dict(self.source_options)}, indent=2
        )


def load_config(spark: SparkSession, path: str) -> RunConfig:
    """Load a config file from any file system. Required settings have no defaults."""
    document_df = spark.read.text(path, wholetext=True).toDF("document")
    row = _with_settings(document_df).first()
    invalid_keys = [
        json_path for name, json_path, _ in SETTINGS if row is None or row[name] is None
    ]
    if invalid_keys:
        raise InvalidConfigError(
            f"{path} has no readable value for: {', '.join(invalid_keys)}"
        )
    return RunConfig(
        row["source_csv_path"],
        TableNames(
            *(row[f"{table_field.name}_table"] for table_field in fields(TableNames))
        ),
        Limits(*(row[threshold_field.name] for threshold_field in fields(Limits))),
        json.loads(row["document"]).get("source_options", {}),
    )


def validate_configs(configs_df: DataFrame) -> DataFrame:
    """Return one row per ``config_id`` with a ``valid`` flag and its settings (null if invalid)."""
    names = [name for name, _, _ in SETTINGS]
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in names))
    validated_df = _with_settings(configs_df).withColumn("valid", is_complete)
    return validated_df.selectExpr(
        "config_id", "valid", *(f"IF(valid, {name}, NULL) AS {name}" for name in names)
    )


def _with_settings(configs_df: DataFrame) -> DataFrame:
    """Add one column per setting, null where the value is missing or has the wrong type."""
    # Spark's parser ignores anything after the first JSON value. Wrap the document in an array,
    # followed by a sentinel, to detect trailing content.
    wrapped = try_parse_json(concat(lit("["), "document", lit(f',"{END_MARKER}"]')))
    is_valid = try_variant_get(wrapped, "$[1]", "string") == END_MARKER
    # The explode prevents a downstream filter from re-parsing the JSON once per setting.
    parsed_df = configs_df.withColumn("parsed", explode(array(when(is_valid, wrapped))))
    values_df = parsed_df.selectExpr(
        *configs_df.columns,
        *(
            f"try_variant_get(parsed, '$[0].{path}') AS {name}"
            for name, path, _ in SETTINGS
        ),
    )
    return values_df.withColumns(
        {name: _cast_json_value(col(name), dtype) for name, _, dtype in SETTINGS}
    )


def _cast_json_value(value: Column, dtype: str) -> Column:
    """Cast a JSON value to ``dtype``. Decimal strings are accepted as numbers."""
    json_type = schema_of_variant(value)
    text = when(json_type == "STRING", value.try_cast("string"))
    if dtype == "string":
        return text
    is_number = json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") | text.rlike(
        DECIMAL_PATTERN
    )
    number = when(is_number, value.try_cast("double"))
    return (
        number
        if dtype == "double"
        else when(number == rint(number), number.try_cast(dtype))
    )
