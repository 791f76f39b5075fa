"""Queries that run the training-data operators on full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tarmac.llm import jaccard, licenses, mixing, packing, quality, secrets
from tarmac.llm.columns import text_or_empty, word_count
from tarmac.llm.embedding_dedup import link_near_duplicates
from tarmac.llm.search import top_inner_products
from tarmac.llm.substring_dedup import remove_repeated_words
from tarmac.llm.suffix_dedup import remove_repeated_bytes
from tarmac.llm.vectors import quantize
from tarmac.sources.datasets import table_path

SOURCE_WEIGHTS = (3, 1, 2)
SEQUENCE_COSTS = packing.training_costs([512, 1024, 2048, 4096, 8192])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def with_secrets(docs: DataFrame) -> DataFrame:
    """Scan for secrets, treating each source as an owner and each document as a repository."""
    return secrets.scan_secrets(docs, owner="source", repository="doc_id")


def with_mix(docs: DataFrame) -> DataFrame:
    """Mix sources to 150% of the corpus word count, with at most two epochs per source."""
    weight_fn = mixing.cyclic_weights(SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs, word_count(text_or_empty("text")), weight_fn, share=1.5, max_epochs=2
    )


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run importance resampling with the documents labelled high quality as the target."""
    return quality.importance_resample(
        docs, labels.filter("quality = 1").select("doc_id")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts by high-confidence secret kind, all spans, and live/example counts.

    Spans are comma-separated ``kind:start:end`` values; ``base_sha256`` hashes the high-confidence ones.
    """

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    high_confidence_kinds = [
        pattern.name for pattern in secrets.SECRET_PATTERNS if pattern.certain
    ]
    return with_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in high_confidence_kinds
        ),
        sha2(format_spans(filter_by_kind(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        size(F.filter("secrets", lambda finding: finding["live"]))
        .cast("long")
        .alias("n_live"),
        size(F.filter("secrets", lambda finding: ~finding["live"]))
        .cast("long")
        .alias("n_examples"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, matched rules and licence category."""
    return licenses.scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        array_join("license_rules", ",").alias("license_rules"),
        "license_category",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and sampled word count."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed = with_mix(read(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count, component and link count at Jaccard >= 0.75."""
    joined = jaccard.jaccard_join(
        read(spark, data_dir, "documents"), 0.75, shingle_words=5
    )
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``kept`` flag and log importance weight against the good examples."""
    resampled = with_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    return resampled.select("doc_id", "log_weight", "kept")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; return per-document counts and a hash of the rest."""
    return remove_repeated_bytes(read(spark, data_dir, "documents"), window=400).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages; return per-document counts and a hash of the rest."""
    return remove_repeated_words(read(spark, data_dir, "documents"), window=35).select(
        "doc_id",
        word_count(text_or_empty("text")).alias("n_words"),
        _total_span_length("removed").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label link count at cosine similarity 0.93 and its ``kept`` flag."""
    linked = link_near_duplicates(read(spark, data_dir, "embeddings"), threshold=0.93)
    is_representative = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return linked.select(
        "vec_id",
        "n_links",
        col("component_id").cast("long"),
        is_representative,
        "recall",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 words and return each piece's placement."""
    docs = read(spark, data_dir, "documents")
    return packing.pack_sequences(
        docs, word_count(text_or_empty("text")), SEQUENCE_COSTS
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of every 20th vector, after quantizing to 1/64."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64)
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
