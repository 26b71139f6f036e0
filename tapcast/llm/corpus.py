"""Shared helpers for corpus operators: document keys, materialization and size-bounded text batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tapcast.sources.workspace import create_scratch_folder

DOC_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"
SLICE_BYTES = 2 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def doc_key(*extra_cols: str) -> Column:
    """Build the composite key `doc` from `doc_id` and a hash of the text and `extra_cols`.

    The hash distinguishes rows with null or duplicate ids, and the struct makes it a null-safe join key.
    """
    # Make the fields nullable to match materialized tables. An implicit cast in a join would add a shuffle.
    return (
        struct("doc_id", xxhash64(text_or_empty(), *extra_cols))
        .cast(DOC_KEY_TYPE)
        .alias("doc")
    )


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add `copy`, a zero-based index within each group of identical rows."""
    counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    block_size = lit(1 << 16)
    blocks = counts.withColumn(
        "first", explode(sequence(lit(0), col("copies") - 1, block_size))
    )
    block_end = least(col("first") + block_size, "copies") - 1
    return blocks.select(
        *df.columns, explode(sequence("first", block_end)).alias("copy")
    )


def take(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Return the full rows of `docs` whose `key` is in `copy_counts` (doc, copies), each repeated `copies` times.

    Rows are first deduplicated by key, keeping the first when ordered by the columns other than `text`.
    """
    keyed = docs.select(key, struct("*").alias("row"))
    window = Window.partitionBy("doc").orderBy(to_json(col("row").dropFields("text")))
    deduplicated = keyed.withColumn("rank", row_number().over(window)).filter(
        "rank = 1"
    )
    repeated = deduplicated.join(copy_counts, "doc").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return repeated.select("row.*")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed only once. Clean up its shuffle files."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about `max_bytes` from batches of non-null texts, without splitting any text."""
    for texts in batches:
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // max_bytes
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
        yield from (
            texts[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )
