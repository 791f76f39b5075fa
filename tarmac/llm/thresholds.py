"""Find the key threshold at which a group's rows fill a budget, without sorting the rows.

Each pass builds a histogram of amounts by group and key bucket. The running total over a group's
buckets identifies where the budget is exhausted, and the next pass refines only that boundary
bucket.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from tarmac.sources.scratch import Materializer

KEY_BITS = 60


def budget_thresholds(
    df: DataFrame, budgets: DataFrame, store: Materializer, bucket_bits: int = 12
) -> DataFrame:
    """Return the key ``threshold`` for each (``group``, ``budget``) pair.

    The threshold brings the total amount of rows with a smaller key closest to the budget.

    ``df`` has ``group``, ``key`` (in [0, 2 ** ``KEY_BITS``)) and ``amount`` columns. It is scanned
    once per pass, so it should be materialized. A group may have several budgets, and a larger
    budget never has a smaller threshold. Rows with equal keys are never split, and are included if
    that gets at least as close to the budget as excluding them. Budgets that are non-positive or
    exceed the group's total produce no output row.
    """
    pending_budgets = (
        budgets.filter(col("budget") > 0)
        .select(
            "group",
            "budget",
            lit(0).cast("long").alias("bucket"),
            lit(0).alias("before"),
        )
        .distinct()
    )
    cumulative_window = Window.partitionBy("group", "budget").orderBy("bucket")
    is_single_key = col("least") == col("greatest")
    resolved, shift = [], KEY_BITS
    while True:
        next_shift = max(shift - bucket_bits, 0)
        bucketed = df.withColumn("bucket", shiftright("key", shift))
        histogram = (
            bucketed.join(pending_budgets, ["group", "bucket"])
            .groupBy(
                "group",
                "budget",
                "before",
                shiftright("key", next_shift).alias("bucket"),
            )
            .agg(
                F.sum("amount").alias("amount"),
                F.min("key").alias("least"),
                F.max("key").alias("greatest"),
            )
        )
        preceding_total = (
            col("before") + F.sum("amount").over(cumulative_window) - col("amount")
        )
        remaining = col("budget") - col("before")
        is_boundary = (remaining > 0) & (remaining <= col("amount"))
        boundary = store(
            histogram.withColumn("before", preceding_total).filter(is_boundary)
        )
        threshold = col("least") + (2 * remaining >= col("amount")).cast("long")
        resolved.append(
            boundary.filter(is_single_key).select(
                "group", "budget", threshold.alias("threshold")
            )
        )
        pending_budgets = boundary.filter(~is_single_key).select(
            "group", "budget", "bucket", "before"
        )
        if pending_budgets.isEmpty():
            return reduce(DataFrame.unionByName, resolved)
        shift = next_shift
