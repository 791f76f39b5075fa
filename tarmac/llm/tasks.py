"""Helpers for partitioning data into bounded-size groups for Python tasks."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import StructType

from tarmac.session import SHUFFLE_PARTITIONS

GROUPS_PER_PARTITION = 32


def repartition_and_group(rows: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Repartition and group by ``keys``, adding partitions if the estimated ``num_groups`` is large.

    Partitions are not coalesced, because a small partition can still be expensive to process.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return rows.repartition(
        max(shuffle_partitions, num_groups // GROUPS_PER_PARTITION), *keys
    ).groupBy(*keys)


def in_buckets(
    rows: DataFrame, key: Column, load: float | None, bucket_load: int
) -> GroupedData:
    """Hash ``key`` into a new ``bucket`` column and group by it, spreading ``load`` evenly."""
    num_buckets = max(1, math.ceil((load or 0) / bucket_load))
    return repartition_and_group(
        rows.withColumn("bucket", pmod(xxhash64(key), num_buckets)),
        num_buckets,
        "bucket",
    )


def apply_to_group_slices(
    rows: DataFrame,
    shared: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    num_groups: int = 0,
) -> DataFrame:
    """Salt groups of any size into slices and call ``func(slice, shared rows)`` on each slice.

    Both inputs contain the group ``key`` and its number of ``slices``. ``rows`` is hash-partitioned
    by ``node``, and the small set of ``shared`` rows is replicated to every slice of its group. A
    slice may be empty.
    """
    slice_id = pmod(xxhash64("node", key), "slices")
    all_slice_ids = explode(sequence(lit(0), col("slices") - 1))
    salted = rows.withColumn("slice", slice_id)
    replicated = shared.withColumn("slice", all_slice_ids)
    replicated = replicated.toDF(*replicated.columns)
    cogrouped = repartition_and_group(salted, num_groups, key, "slice").cogroup(
        repartition_and_group(replicated, num_groups, key, "slice")
    )
    return cogrouped.applyInArrow(func, schema)
