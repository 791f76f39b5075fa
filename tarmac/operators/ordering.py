"""Global ranks and running totals without shuffling the whole table into a single partition.

Rows are range-partitioned by the sort order. Each partition is processed independently and offset
by the total of the preceding partitions, so only one value per partition is collected.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tarmac.functions.stats import total
from tarmac.sources.scratch import materialize

SLICE, BEFORE = "_slice", "_before"
# Stride between the first ``monotonically_increasing_id`` values of consecutive partitions.
IDS_PER_PARTITION = 2**33


def with_rank(df: DataFrame, order_by: Sequence[Column], rank_col: str) -> DataFrame:
    """Add a global 1-based row number following a total order, without ties or gaps."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_rank = monotonically_increasing_id() % IDS_PER_PARTITION + 1
    with_offsets_df = _with_partition_offsets(
        sorted_df.withColumn(rank_col, local_rank), lit(1)
    )
    return with_offsets_df.select(
        *df.columns, (col(BEFORE) + col(rank_col)).alias(rank_col)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount: Column
) -> DataFrame:
    """Add the ``running_total`` and ``grand_total`` of an integer column, following a total order."""
    with_offsets_df = _with_partition_offsets(df.repartitionByRange(*order_by), amount)
    window = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = (col(BEFORE) + F.sum(amount).over(window)).alias("running_total")
    return with_offsets_df.select(*df.columns, running_total, "grand_total")


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows with a leading rank column. Only those rows go to a single task."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``position``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def _with_partition_offsets(partitioned_df: DataFrame, amount: Column) -> DataFrame:
    """Add the partition ID (``SLICE``), its starting offset (``BEFORE``) and the ``grand_total``.

    The rows are materialized because Spark samples the range boundaries, so recomputing the
    DataFrame could partition it differently.
    """
    materialized_df = materialize(
        partitioned_df.withColumn(SLICE, spark_partition_id()), "ordered"
    )
    partition_totals = dict(materialized_df.groupBy(SLICE).agg(total(amount)).collect())
    num_partitions = max(partition_totals, default=0) + 1
    offsets = list(
        accumulate(
            (partition_totals.get(index, 0) for index in range(num_partitions)),
            initial=0,
        )
    )
    offset = from_json(lit(str(offsets)), "array<bigint>")[col(SLICE)]
    return materialized_df.withColumns(
        {BEFORE: offset, "grand_total": lit(offsets[-1]).cast("bigint")}
    )
