"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mask PII, mix and pack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tapcast.llm import mixing, packing, pii, quality, simhash
from tapcast.llm.corpus import read_table, materialize
from tapcast.llm.tokens import Tokenizer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or by a tree model trained on the `labels` table."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`."""
    masked = pii.mask_pii(docs, pii.fit_span_model(docs))
    return masked.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    return mixing.sample_mixture(docs, Tokenizer().count(col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every document, including repeated documents, to a training sequence."""
    return packing.plan_packing(docs, Tokenizer().count(col("text")))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_masking", mask_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
