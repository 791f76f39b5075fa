"""Exact similarity join on word shingles, implemented as a metric-space join on Jaccard distance.

Texts are partitioned by pivots into Voronoi regions, and texts near a boundary are replicated into
windows derived from the triangle inequality. Regions are split recursively until they are small
enough for pairwise comparison (see ``regions``). Spark splits regions that are too large for one
task; further splitting happens within the task.

Pivots don't work for the initial partitioning, because unrelated texts are at distance 1 from all of
them. The initial regions come from prefix filtering instead: two similar sets must share a shingle
that is among the rarest of each, and all texts with such a shingle go to the same region. A text may
belong to several regions, and most belong to none. A pair is counted in the first region it shares.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_and,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tarmac.functions.stats import total
from tarmac.llm import regions
from tarmac.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    split_words,
    window_hashes,
)
from tarmac.llm.blocks import BLOCK_BYTES, TextBlock, FrequencyLookup, map_blocks
from tarmac.llm.columns import (
    WORD,
    join_results,
    digest,
    text_or_empty,
    unique_column_name,
)
from tarmac.llm.components import connected_components
from tarmac.llm.regions import Sets
from tarmac.llm.tasks import in_buckets, apply_to_group_slices
from tarmac.operators.ordering import top_n_per_group
from tarmac.sources.scratch import Materializer, materialize, workspace

TEXTS = f"{regions.MEMBERS}, key binary, rarest array<long>"
MEMBER_COLUMNS = ("region", "earlier", *Sets._fields[:5])
MEMBER_BYTES, REGION_BYTES = 256, 8 * 2**20
# Work can be quadratic in a region's set count, so many short texts also make it oversized.
REGION_SETS = 1024
# Maximum rounds of pivot partitioning in Spark before falling back to tiling.
SPARK_DEPTH = 8
# The ``apart`` bit for sets so close to an initial region's centre that any two of them are linked.
CORE = 1


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    identifier: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id`` (the connected component's minimum id).

    Each document is represented by its distinct shingles of ``shingle_words`` words, after ASCII
    lowercasing; a shorter document becomes a single shingle. Shingles are compared by 64-bit hash.
    Two rows are linked if their Jaccard similarity is at least ``threshold``, in exact arithmetic.
    ``block_bytes`` and ``region_bytes`` limit the data per task and don't affect the result.

    Null, empty or blank texts have no shingles and no links. Texts are never truncated. Duplicate
    rows are linked to each other. A null id is never used as the id of a component that has a
    non-null one. All rows are kept, and existing columns with the three output names are
    overwritten. Empty input produces empty output.
    """
    content = text_or_empty(text)
    clusters = _cluster_texts(
        docs, content, identifier, threshold, shingle_words, block_bytes, region_bytes
    )

    def build_output_columns(_, result: Column) -> dict[str, Column]:
        component_id = when(result["size"] > 0, result["least"]).otherwise(
            col(identifier)
        )
        return {
            "n_shingles": result["size"],
            "n_links": result["n_links"],
            "component_id": component_id,
        }

    return join_results(docs, {"key": digest(content)}, clusters, build_output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one row per ``jaccard_join`` component, leaving the columns unchanged.

    The row with the smallest id is kept, with ties between different texts broken by digest. Rows
    without words have no links, so they are all kept.
    """
    content = text_or_empty(text)
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_turn")
    clusters = _cluster_texts(
        docs, content, identifier, threshold, shingle_words, BLOCK_BYTES, REGION_BYTES
    )
    # Spark applies the window limit in each task before the shuffle, so duplicates can't cause skew.
    dedup_window = Window.partitionBy(key_col).orderBy(asc_nulls_last(identifier))
    deduplicated = (
        docs.filter(content.rlike(WORD))
        .withColumn(key_col, digest(content))
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(
            clusters.filter("leads").select(col("key").alias(key_col)), key_col, "semi"
        )
    )
    return docs.filter(~content.rlike(WORD)).unionByName(
        deduplicated.drop(key_col, row_number_col)
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, as a flat array and offsets."""
    words = split_words(pc.ascii_lower(texts.view(pa.string())).view(pa.binary()))
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = window_hashes(padded_hashes, width)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def _cluster_texts(
    docs: DataFrame,
    content: Column,
    identifier: str,
    threshold: float,
    width: int,
    block_bytes: int,
    region_bytes: int,
) -> DataFrame:
    """Cluster the distinct texts and return one row per ``key``.

    Each row has the shingle count (``size``), ``n_links``, the component's minimum id (``least``)
    and whether the text is the component's representative (``leads``).
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and a shingle at least one word long"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)

    def extract_shingles(texts: pa.Array) -> np.ndarray:
        return shingle_sets(texts, width)[0]

    def build_signatures(block: TextBlock, frequencies: FrequencyLookup) -> pa.Table:
        return _build_prefix_signatures(block, frequencies, width, exact_threshold)

    with workspace(docs.sparkSession, "jaccard") as store:
        texts = store(
            map_blocks(
                docs, content, extract_shingles, build_signatures, TEXTS, block_bytes
            )
        )
        links = store(
            _find_links(
                _assign_regions(texts, store), exact_threshold, region_bytes, store
            )
        )
        roots = connected_components(links.select("node", "root"), store)
        min_ids = docs.groupBy(digest(content).alias("key")).agg(
            F.min(identifier).alias("least")
        )
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("to_others"))
        n_links = coalesce("to_others", lit(0)) + col("copies") - 1
        clusters = store(
            texts.join(link_counts, "node", "left")
            .join(roots, "node", "left")
            .join(min_ids, "key")
            .withColumn("root", coalesce("root", "node"))
            .withColumn("n_links", when(col("size") > 0, n_links).otherwise(0))
            .select("key", "size", "n_links", "root", "least")
        )
        representative = F.min(
            struct(isnull("least").alias("has_no_id"), "least", "key")
        ).alias("first")
        with_representative = clusters.join(
            store(clusters.groupBy("root").agg(representative)), "root"
        )
        is_representative = (col("key") == col("first.key")).alias("leads")
        return materialize(
            with_representative.select(
                "key", "size", "n_links", "first.least", is_representative
            ),
            "jaccard",
        )


def _build_prefix_signatures(
    block: TextBlock, frequencies: FrequencyLookup, width: int, threshold: Fraction
) -> pa.Table:
    """Build each text's prefix-filter signature from its rarest shingles.

    If a linked set can lack at most k of a set's shingles, it must contain one of any k + 1. All
    sets take this prefix from the same global order, rarest first. Shingles unique to one text fill
    prefix slots without producing candidates, so a text with enough of them can be pruned.
    """
    shingles, offsets = shingle_sets(block.texts, width)
    sizes = np.diff(offsets)
    frequency = frequencies(shingles)
    n_shared = np.diff(lengths_to_offsets(frequency > 1)[offsets])
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.clip(n_shared - min_overlap + 1, 0, sizes)
    is_candidate = prefix_lengths > 0
    text_idx = parent_indices(offsets)
    shared_idx = np.flatnonzero(is_candidate[text_idx] & (frequency > 1))
    shared_idx = shared_idx[
        np.argsort(text_idx[shared_idx] << 32 | frequency[shared_idx], kind="stable")
    ]
    prefixes = shingles[
        shared_idx[
            concat_ranges(
                lengths_to_offsets(n_shared * is_candidate)[:-1], prefix_lengths
            )
        ]
    ]
    return pa.table(
        {
            "node": block.number << 32 | np.arange(len(sizes)),
            "copies": block.copies,
            "size": sizes,
            "apart": np.zeros_like(sizes),
            "shingles": pack_binary(
                shingles[is_candidate[text_idx]],
                lengths_to_offsets(sizes * is_candidate),
            ),
            "key": block.digests,
            "rarest": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths), prefixes.view(np.int64)
            ),
        }
    )


def _assign_regions(texts: DataFrame, store: Materializer) -> DataFrame:
    """Return one row per text and ``region``, listing the text's preceding regions in ``earlier``.

    A shingle's region id is the smallest node within two hops. This puts a group of near-duplicates
    in one region without chaining unrelated groups across the corpus through incidental overlaps.
    """
    postings = texts.select("node", explode("rarest").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    shared_postings = postings.join(store(shingle_stats.filter("n > 1")), "shingle")
    edges = store(shared_postings.select("node", "first").distinct())
    propagated = edges.withColumn(
        "reached", F.min("first").over(Window.partitionBy("node"))
    )
    region_ids = store(propagated.groupBy("first").agg(F.min("reached").alias("name")))
    sorted_region_ids = sort_array(collect_set("name")).alias("names")
    with_regions = texts.join(
        edges.join(region_ids, "first").groupBy("node").agg(sorted_region_ids), "node"
    )
    members = with_regions.select(
        "*", posexplode("names").alias("index", "name")
    ).withColumns(
        {
            "region": col("name").cast("string"),
            "earlier": F.slice("names", 1, col("index")),
        }
    )
    return members.select(*MEMBER_COLUMNS)


def _find_links(
    members: DataFrame, threshold: Fraction, region_bytes: int, store: Materializer
) -> DataFrame:
    """Split regions until each fits in a task, then join locally. A node may have several rows."""
    set_bytes = _estimate_set_bytes(region_bytes)
    bucket_bytes = region_bytes // 4
    fits_task = col("load") <= region_bytes
    members = store(members.withColumn("stuck", lit(False)))
    ready_dfs, core_links = [], []
    for depth in range(SPARK_DEPTH + 1):
        region_stats = members.groupBy("region", "stuck").agg(
            F.sum(set_bytes).alias("load"),
            F.sum(set_bytes * col("apart").bitwiseAND(CORE)).alias("core_load"),
            _has_pairs(),
        )
        region_stats = store(region_stats.filter("has_pairs"))
        with_stats = members.drop("stuck").join(region_stats, "region")
        should_split = ~fits_task & ~col("stuck") & lit(depth < SPARK_DEPTH)
        ready_dfs.append(with_stats.filter(fits_task).select(*MEMBER_COLUMNS))
        if depth:
            ready_dfs.append(
                _tile_regions(
                    with_stats.filter(~fits_task & ~should_split), region_bytes
                )
            )
        if region_stats.filter(should_split).isEmpty():
            break
        splits = store(
            _split_large_regions(
                with_stats.filter(should_split), threshold, region_bytes, depth
            )
        )
        members = _resolve_splits(splits, store)
        if not depth:
            core_links.append(_count_core_links(splits.filter(_is_cell()), store))

    def join_bucket(bucket: pa.Table) -> pa.Table:
        return regions.join_regions(bucket, threshold, SPARK_DEPTH + 1)

    partitioned = reduce(DataFrame.unionByName, ready_dfs)
    [total_bytes] = partitioned.agg(F.sum(_estimate_set_bytes(bucket_bytes))).first()
    buckets = in_buckets(partitioned, col("region"), total_bytes, bucket_bytes)
    return reduce(
        DataFrame.unionByName,
        core_links,
        buckets.applyInArrow(join_bucket, regions.LINKS),
    )


def _estimate_set_bytes(budget_bytes: int) -> Column:
    """Estimate a set's size in bytes, with a floor so that ``REGION_SETS`` sets fill the budget."""
    return greatest(length("shingles") + MEMBER_BYTES, lit(budget_bytes // REGION_SETS))


def _split_large_regions(
    oversized: DataFrame, threshold: Fraction, region_bytes: int, depth: int
) -> DataFrame:
    """Partition oversized regions into Voronoi cells and boundary windows, one slice at a time."""

    def split_slice(rows: pa.Table, sampled_rows: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({})
        sample = Sets.read(sampled_rows)
        centre = sample.centre()
        members = Sets.read(rows).relative_to(centre)
        sample = sample.relative_to(centre)
        members = members._replace(node=np.arange(len(rows)))
        if not depth:
            # Sets link if their symmetric difference is at most this fraction of their summed sizes.
            max_diff_ratio = (1 - threshold) / (1 + threshold)
            is_near_centre = (
                np.diff(members.offsets) * max_diff_ratio.denominator
                <= members.size * max_diff_ratio.numerator
            )
            is_first_region = pc.list_value_length(rows["earlier"]).to_numpy() == 0
            members = members._replace(apart=(is_near_centre & is_first_region) * CORE)
        tables = []
        for name, partition in regions.partition_by_pivots(
            members, sample, float(1 - threshold), depth
        ):
            passthrough = rows.select(["node", "region", "earlier"]).take(
                partition.node
            )
            tables.append(
                partition._replace(node=passthrough["node"])
                .table()
                .append_column("region", passthrough["region"])
                .append_column("earlier", passthrough["earlier"])
                .append_column("part", pa.repeat(name, len(passthrough)))
            )
        return pa.concat_tables(tables)

    with_slices = oversized.withColumn("slices", ceil(col("load") / region_bytes))
    hash_order = [xxhash64("node", "region"), col("node")]
    pivot_sample = top_n_per_group(
        with_slices, ["region"], hash_order, regions.PIVOT_SAMPLE
    )
    schema = f"{regions.MEMBERS}, region string, earlier array<long>, part string"
    return apply_to_group_slices(
        with_slices, pivot_sample, "region", split_slice, schema
    )


def _resolve_splits(splits: DataFrame, store: Materializer) -> DataFrame:
    """Turn cost-effective splits into new regions; revert the rest and mark them ``stuck``."""
    sizes = splits.groupBy("region", "part").agg(count("*").alias("sets"), _has_pairs())
    cost_before = F.sum(when(_is_cell(), col("sets"))) ** regions.SIZE_POWER
    cost_after = total(when(col("has_pairs"), col("sets") ** regions.SIZE_POWER))
    split_status = sizes.groupBy("region").agg(
        (cost_after > regions.MAX_SHARE * cost_before).alias("stuck")
    )
    members = splits.join(store(split_status), "region").filter(
        _is_cell() | ~col("stuck")
    )
    suffix = when(~col("stuck"), col("part"))
    return members.withColumn("region", concat_ws("/", "region", suffix)).drop("part")


def _is_cell() -> Column:
    return ~col("part").contains(regions.BETWEEN)


def _has_pairs() -> Column:
    return ((count("*") > 1) & (bit_and("apart") == 0)).alias("has_pairs")


def _count_core_links(members: DataFrame, store: Materializer) -> DataFrame:
    """Count the links within each initial region's core, at any size, without pairwise comparison."""
    core = members.filter(col("apart").bitwiseAND(CORE) != 0)
    totals = core.groupBy("region").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    n_links = (col("all") - col("copies")).alias("n_links")
    return core.join(store(totals), "region").select("node", "root", n_links)


def _tile_regions(oversized: DataFrame, region_bytes: int) -> DataFrame:
    """Hash-partition regions that pivots can't split into chunks, and emit a tile per chunk pair.

    Pairs of core chunks are skipped, since their links are counted separately.
    """
    n_core_chunks = ceil(2 * col("core_load") / region_bytes)
    n_other_chunks = ceil(2 * (col("load") - col("core_load")) / region_bytes)
    in_core = col("apart").bitwiseAND(CORE) != 0
    node_hash = xxhash64("node")
    chunk_id = when(in_core, -1 - pmod(node_hash, n_core_chunks)).otherwise(
        pmod(node_hash, n_other_chunks)
    )
    paired_chunk_ids = sequence(
        when(in_core, 0).otherwise(-n_core_chunks), n_other_chunks - 1
    )
    chunk = col("share")
    paired_chunk = col("partner")
    lower_bit, upper_bit = regions.side_bits(SPARK_DEPTH)
    side_bit = (
        when(chunk < paired_chunk, lower_bit)
        .when(chunk > paired_chunk, upper_bit)
        .otherwise(0)
    )
    tile_id = concat_ws(
        ":", "region", least(chunk, paired_chunk), greatest(chunk, paired_chunk)
    )
    paired = oversized.withColumn("share", chunk_id).withColumn(
        "partner", explode(paired_chunk_ids)
    )
    tiles = paired.withColumns(
        {"region": tile_id, "apart": col("apart").bitwiseOR(side_bit)}
    )
    return tiles.select(*MEMBER_COLUMNS)
