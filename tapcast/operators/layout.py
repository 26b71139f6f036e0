"""Partitioning and join helpers that handle data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tapcast.sources.workspace import stage

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 128 << 20
ROWS_PER_TASK = 200_000
_SALTS_PER_TASK = 4
_OFFSET_BUCKET_SIZE = 64


def get_partition_count(spark: SparkSession, waves: int = 1) -> int:
    """Return the configured shuffle partition count or `waves` partitions per core, whichever is larger."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, waves * spark.sparkContext.defaultParallelism)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[Column | str], waves: int = 1
) -> DataFrame:
    """Hash partition by `keys` into at least `waves` partitions per core.

    Use this for steps that are expensive relative to their input size, such as wide windows, model fitting
    or opening files, which adaptive query execution (AQE) would coalesce into too few tasks.
    """
    return df.repartition(get_partition_count(df.sparkSession, waves), *keys)


def repartition_by_size(
    df: DataFrame, keys: Sequence[Column | str], weight: int = 1
) -> DataFrame:
    """Repartition like `repartition_by_keys`, but scale the partition count with the row count.

    This triggers a count, so `df` should be stored or staged. Each row counts as `weight` rows.
    """
    required_partitions = math.ceil(weight * df.count() / ROWS_PER_TASK)
    return df.repartition(
        max(get_partition_count(df.sparkSession), required_partitions), *keys
    )


def repartition_by_range(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Repartition like `repartition_by_keys`, but by range, so the output files are ordered by `keys`."""
    return df.repartitionByRange(get_partition_count(df.sparkSession), *keys)


def join_without_broadcast(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join a table with few rows per key. `df` is not shuffled if already partitioned by `keys`.

    Nothing is broadcast, so `lookup_df` can grow with the data.
    """
    return df.join(lookup_df.hint("shuffle_hash"), list(keys), how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a narrow lookup table on potentially skewed join keys. `how` is inner, left, semi or anti.

    The lookup is scanned for its row count and byte size, so it should be stored or staged. A small lookup is
    broadcast. Otherwise each skewed key is salted in proportion to its row count, and only the lookup rows for those
    keys are replicated. The salt is a hash of the row's values and partition ID, so it separates even exact
    duplicates in different partitions and is deterministic across task retries.
    """
    keys = list(keys)
    n_rows, n_bytes = lookup_df.selectExpr(
        "count(*)", "sum(octet_length(to_json(struct(*))))"
    ).first()
    if n_rows <= broadcast_rows and (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), keys, how)
    skew_df = broadcast(_find_skewed_keys(df, keys))
    n_salts = coalesce("_salts", lit(1))
    salt = pmod(xxhash64(*df.columns, spark_partition_id()), n_salts)
    salted_df = df.join(skew_df, keys, "left").withColumn("_salt", salt).drop("_salts")
    replica_df = lookup_df.join(skew_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replica_df.drop("_salts"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def with_offsets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], size: str
) -> DataFrame:
    """Add `offset`, the sum of `size` over the key's preceding rows. The first `order` column must be numeric.

    The prefix sum is computed within buckets of consecutive rows and then across the bucket totals, so no
    single task scans all rows of a key.
    """

    def sum_preceding(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(column).over(window), lit(0))

    bucket_keys = [*keys, "_span"]
    df = df.withColumn("_span", floor(col(order[0]) / _OFFSET_BUCKET_SIZE))
    bucket_totals_df = df.groupBy(*bucket_keys).agg(F.sum(size).alias("total"))
    bucket_offsets_df = bucket_totals_df.select(
        *bucket_keys, sum_preceding("total", keys, ["_span"]).alias("offset")
    )
    joined_df = join_without_broadcast(df, bucket_offsets_df, bucket_keys)
    return joined_df.withColumn(
        "offset", col("offset") + sum_preceding(size, bucket_keys, order)
    ).drop("_span")


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys too large for one salt bucket, with their salt counts. There are at most a few per task."""
    counts_df = stage(df.groupBy(*keys).count())
    (total_rows,) = counts_df.agg(F.sum("count")).first()
    max_rows = 1 + (total_rows or 0) // (
        _SALTS_PER_TASK * get_partition_count(df.sparkSession)
    )
    return counts_df.filter(col("count") > max_rows).select(
        *keys, ceil(col("count") / max_rows).alias("_salts")
    )
