"""Hourly job that loads delivered files into catalog tables through all three quality gates."""

from datetime import datetime

from pyspark.sql import SparkSession

from tarmac.config import load_config
from tarmac.plans.incremental import IncrementalLakehouse
from tarmac.sources.csv import stream_deliveries
from tarmac.streaming.layers import BronzeStream


def run_scheduled(
    spark: SparkSession,
    config_path: str,
    root: str,
    database: str,
    scheduled_at: datetime,
) -> None:
    """Ingest new files from the source folder, then update and validate each layer in turn.

    The source contains CSV files, each parsed using its own header. A path ending in ``.parquet``
    is read as an archive of such deliveries. Spark's file source tracks processed files, so file
    timestamps are irrelevant. Checks cover all rows loaded so far. A failed quality gate raises
    ``QualityGateError`` and leaves downstream layers unchanged until a later run catches up.

    Freshness is the time between this run and the last one that loaded a row. Rerunning with the
    same ``scheduled_at`` is idempotent: neither rows nor log records are duplicated.
    """
    config = load_config(spark, config_path)
    lakehouse = IncrementalLakehouse(
        spark, root, config.tables, config.limits, lambda: scheduled_at
    )
    stream = BronzeStream(spark, root, lakehouse=lakehouse)
    source_path = config.source_csv_path
    is_archive = source_path.rstrip("/").endswith(".parquet")
    stream.catch_up(
        stream.watch(source_path)
        if is_archive
        else stream_deliveries(spark, source_path)
    )
    bronze_state = lakehouse.bronze.table.state()
    idempotency_key = f"{scheduled_at}, after load {bronze_state.get('loads', 0)}, under {config.limits}"
    try:
        lakehouse.gate(lakehouse.bronze_result(), idempotency_key)
        lakehouse.merge_bronze()
        lakehouse.gate(lakehouse.silver_result(), idempotency_key)
        lakehouse.refresh_gold()
        lakehouse.gate(
            lakehouse.gold_result(bronze_state.get("loaded_at")), idempotency_key
        )
    finally:
        lakehouse.register(database)
