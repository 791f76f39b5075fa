"""Spark session configuration and concurrent execution of independent Spark jobs."""

import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
# One task can hold the keys or counters for this many flights with little spill.
FLIGHTS_PER_PARTITION = 4_000_000
# Deduplication sorts full report rows, and this many use about 250 MB of memory.
REPORTS_PER_SORT = 1_000_000
# Compressed flight data expands about 20x in memory, so a split of this size uses about 300 MB.
SPLIT_BYTES = 16 * 2**20

# These settings only affect performance. Every job returns the same rows without them.
TUNING = {
    # Allow a table with only a few small files to be read by several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Listing a year of date partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Sketches are per route; by default a task falls back to sort-based aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Repeated runs and micro-batches generate the same code, so cache the compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTING_LOCK = RLock()
_active_split_overrides: Counter[SparkSession] = Counter()
_original_split_sizes: dict[SparkSession, str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``TUNING`` and ``settings``; ``master`` defaults to spark-submit's.

    The Spark UI is disabled by default because the jobs run unattended.
    """
    spark_conf = {"spark.ui.enabled": "false", **TUNING, **(settings or {})}
    builder = SparkSession.builder.appName("tarmac").config(map=spark_conf)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Override a session setting for the duration of a short ``with`` block.

    A lock is held throughout so that one thread cannot save and restore another's temporary value.
    """
    with _SETTING_LOCK:
        original_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            _restore_conf(spark, name, original_value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the session's input splits at about ``SPLIT_BYTES`` within a ``with`` block.

    A task buffers its entire input when it sorts or aggregates before a shuffle or partitioned
    write. A scan uses the config of the session that opened its files, so the override must be set
    on that session. Blocks may be long-running and overlap; the last to exit restores the original
    value. A smaller split size is left unchanged.
    """
    with _SETTING_LOCK:
        if _parse_byte_size(spark.conf.get(SPLIT_SIZE)) > SPLIT_BYTES:
            _original_split_sizes[spark] = spark.conf.get(SPLIT_SIZE, None)
            spark.conf.set(SPLIT_SIZE, SPLIT_BYTES)
        _active_split_overrides[spark] += 1
    try:
        yield
    finally:
        with _SETTING_LOCK:
            _active_split_overrides[spark] -= 1
            if not _active_split_overrides[spark]:
                del _active_split_overrides[spark]
                if spark in _original_split_sizes:
                    _restore_conf(spark, SPLIT_SIZE, _original_split_sizes.pop(spark))


def scale_shuffle_partitions(
    flights_df: DataFrame,
    row_count: int | None = None,
    rows_per_partition: int = FLIGHTS_PER_PARTITION,
) -> DataFrame:
    """Rebind the DataFrame to a new session if its row count requires more shuffle partitions.

    Spark coalesces small shuffle partitions, but it cannot split large ones in an aggregation.
    """
    spark = flights_df.sparkSession
    num_partitions = math.ceil(
        (flights_df.count() if row_count is None else row_count) / rows_per_partition
    )
    if num_partitions <= int(spark.conf.get(SHUFFLE_PARTITIONS)):
        return flights_df
    scaled_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        SHUFFLE_PARTITIONS: num_partitions,
    }.items():
        if scaled_session.conf.isModifiable(name):
            scaled_session.conf.set(name, value)
    view_name = f"tarmac_{uuid.uuid4().hex}"
    flights_df.createGlobalTempView(view_name)
    try:
        return scaled_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    The jobs inherit the caller's job group and scheduler pool, so cancelling the caller's job
    group cancels them too.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _restore_conf(spark: SparkSession, name: str, before: str | None) -> None:
    if before is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, before)


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``128MB``, ``512k`` or ``1024`` to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
