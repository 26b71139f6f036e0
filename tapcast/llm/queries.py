"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lower, lpad, sha2, size

from tapcast.llm import licenses, mixing, packing, pii, quality, simhash, suffix_dedup
from tapcast.llm.corpus import read_table
from tapcast.llm.tokens import Tokenizer


def sequence_packing(
    spark: SparkSession, data_dir: str, vocab_path: str | None = None
) -> DataFrame:
    """Assign every document chunk a position in a packed sequence of 512 to 8,192 tokens."""
    return packing.plan_packing(
        read_table(spark, data_dir, "documents"),
        Tokenizer(vocab_path).count(col("text")),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes and return per-document counts and a digest of the remaining bytes."""
    deduplicated = suffix_dedup.remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_length=400
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(
    spark: SparkSession, data_dir: str, vocab_path: str | None = None
) -> DataFrame:
    """Build a corpus-sized sampling schedule that closes 75% of the entropy gap to a uniform source mix."""
    return mixing.build_mixing_schedule(
        read_table(spark, data_dir, "documents"),
        Tokenizer(vocab_path).count(col("text")),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic rules and a model fitted on `labels`."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with their locations and differences from the standard text."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of high-confidence PII spans, plus all spans as `kind:start:end`."""

    def format_spans(column_name: str) -> Column:
        return expr(
            f"array_join(transform({column_name}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    detections = pii.find_pii(docs, pii.fit_span_model(docs))
    return detections.withColumn(
        "certain", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
