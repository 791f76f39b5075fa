"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. All but the
last return ``DOCUMENT_COLUMNS``; extra columns are dropped regardless of their names.

Edge cases follow the underlying operators. Documents without words pass the first three stages and
are excluded from the mix. Duplicate rows are removed in the second stage, other nulls are passed
through, texts are never truncated, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, length, when

from tarmac.llm import jaccard, mixing, packing, queries, secrets
from tarmac.sources.scratch import materialize, workspace

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by resampling towards the high-quality examples in ``labels``."""
    scored_df = queries.with_quality(docs, queries.read(spark, sf_dir, "labels"))
    return scored_df.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), 0.75, shingle_words=5
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that look live. Widely copied examples are harmless and are kept."""
    text = secrets.redact(col("text"), col("secrets"))
    has_live_secret = exists("secrets", lambda secret: secret["live"])
    n_chars = when(has_live_secret, length("text")).otherwise(col("n_chars"))
    redacted_df = (
        queries.with_secrets(docs)
        .withColumn("text", text)
        .withColumn("n_chars", n_chars)
    )
    return redacted_df.select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target weight."""
    return mixing.explode_copies(queries.with_mix(docs)).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed texts into training sequences, returning one row per sequence."""
    return packing.pack_texts(docs, queries.SEQUENCE_COSTS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus") as materializer:
        for _, stage in upstream_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")
