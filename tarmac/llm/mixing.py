"""Mix sources to target weights using hash-threshold sampling.

To upsample a source by 1.4x, every document is included once and those with the smallest hashes
are included again. The threshold is computed from histograms, so documents are never sorted, a
skewed source costs one row per bucket per task, and a smaller mix is always a subset of a larger
one. Only built-in functions are used, and sources are never collected to the driver.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tarmac.llm.columns import join_results, unique_column_name
from tarmac.llm.thresholds import KEY_BITS, budget_thresholds
from tarmac.operators.ordering import with_rank
from tarmac.sources.scratch import materialize, workspace

WeightFunction = Callable[[DataFrame], DataFrame]


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(sources, [col("source").asc_nulls_last()], "rank")
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    size: Column,
    weight_fn: WeightFunction,
    share: float,
    max_epochs: float,
    source_col: str = "source",
    key_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add per-document ``size`` and ``copies``, and per-source ``source_size`` and ``target``.

    A budget of ``share`` times the corpus size is allocated to sources by weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    ``weight_fn`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. Whole
    documents are sampled by a hash of ``key_cols`` and ``seed``, and each source ends up within
    half a document of its target.

    Null is treated as a regular source. Null or negative sizes and weights count as 0, and
    documents of size 0 get no copies. Rows with equal ``key_cols`` are sampled as one document and
    get the same number of copies. All rows are preserved, and existing columns with the output
    names are overwritten. Empty input produces empty output.
    """
    doc_columns = {
        "key": struct(col(source_col).alias("source")),
        "hash": shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - KEY_BITS),
        "size": greatest(size.cast("long"), lit(0)),
    }
    with workspace(docs.sparkSession, "mix") as materializer:
        hashed_docs = materializer(
            docs.select(*doc_columns.values()).toDF("group", "key", "amount")
        )
        source_sizes = materializer(
            hashed_docs.groupBy("group.source").agg(
                F.sum("amount").alias("source_size")
            )
        )
        targets = compute_source_targets(weight_fn(source_sizes), share, max_epochs)
        full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        quotas = targets.select(
            struct("source").alias("group"),
            "source_size",
            "target",
            full_epochs.alias("epochs"),
            (col("target") - full_epochs * col("source_size")).alias("budget"),
        )
        sampling_plan = quotas.join(
            budget_thresholds(hashed_docs, quotas, materializer),
            ["group", "budget"],
            "left",
        )
        sampling_plan = materialize(
            sampling_plan.withColumnRenamed("group", "key"), "mix"
        )

    def build_output_columns(
        document: Mapping[str, Column], quota: Column
    ) -> dict[str, Column]:
        extra_copy = coalesce(document["hash"] < quota["threshold"], lit(False)).cast(
            "int"
        )
        copies = when(document["size"] > 0, quota["epochs"] + extra_copy).otherwise(0)
        return {
            "size": document["size"],
            "source_size": quota["source_size"],
            "target": quota["target"],
            "copies": copies.cast("int"),
        }

    return join_results(docs, doc_columns, sampling_plan, build_output_columns)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times to produce the final mix."""
    temp_col = unique_column_name(mixed, "_turn")
    return mixed.withColumn(
        temp_col, explode(array_repeat(lit(0), col("copies")))
    ).drop(temp_col)


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to a DataFrame of ``source_size`` and ``weight``.

    Uses water-filling: the allocation per unit of weight increases until no more sources reach
    their cap. Each iteration runs one aggregation over the sources.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale
