"""Audit the integrity of a WARC collection replica with Merkle trees.

A leaf hashes, in order, the records that start within one offset range of a file. Each internal node hashes up to 16
adjacent children, and the root hashes all of the file's top-level nodes. The trees are DataFrames, so those of a
trusted copy can be saved and used to verify later replicas without rereading that copy.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
)

from tapcast.llm.corpus import materialize
from tapcast.llm.warc import hash_records

LEAF_BYTES = 1 << 18
TREE_HEIGHT = 3
_FAN_OUT_BITS = 4


class MerkleForest(NamedTuple):
    """One Merkle tree per file: the hashed `records`, and `levels` (file, node, digest) from leaves to roots."""

    records: DataFrame
    levels: list[DataFrame]

    def save(self, folder: str) -> None:
        """Write the forest to a new folder."""
        self.records.write.parquet(f"{folder}/records")
        for i, level in enumerate(self.levels):
            level.write.parquet(f"{folder}/level_{i}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MerkleForest":
        """Load a forest written by `save`."""
        levels = [
            spark.read.parquet(f"{folder}/level_{i}") for i in range(TREE_HEIGHT + 1)
        ]
        return cls(spark.read.parquet(f"{folder}/records"), levels)


def build_merkle_forest(
    records: DataFrame, leaf_bytes: int = LEAF_BYTES
) -> MerkleForest:
    """Build one Merkle tree per file from the output of `hash_records`.

    Forests are only comparable if built with the same `leaf_bytes`. Duplicate rows and extra columns are ignored.
    """
    leaf = expr(f"offset div {leaf_bytes:d}").alias("parent")
    records = materialize(
        records.select("file", "offset", "length", "digest", "target_uri", leaf)
    )
    levels = []
    children = records.withColumnRenamed("offset", "node")
    for level in range(TREE_HEIGHT + 1):
        child_digests = sort_array(
            collect_set(concat(lpad(F.hex("node"), 16, "0"), F.hex("digest")))
        )
        digest = unhex(sha2(concat_ws(",", lit(level), child_digests), 256))
        nodes = children.groupBy("file", col("parent").alias("node")).agg(
            digest.alias("digest")
        )
        parent = (
            shiftright("node", _FAN_OUT_BITS)
            if level < TREE_HEIGHT - 1
            else lit(0).cast("long")
        )
        levels.append(children := materialize(nodes.withColumn("parent", parent)))
    return MerkleForest(records, levels)


def find_mismatched_nodes(
    original: MerkleForest, replica: MerkleForest
) -> list[DataFrame]:
    """Return mismatched nodes (file, node) per level, roots first. Only children of mismatched nodes are compared."""
    mismatches = []
    for levels in reversed(list(zip(original.levels, replica.levels))):
        expected, actual = (
            _filter_by_parents(level, mismatches[-1]) if mismatches else level
            for level in levels
        )
        joined = expected.join(
            actual.withColumnRenamed("digest", "other"), ["file", "node"], "full"
        )
        mismatches.append(
            materialize(joined.filter("NOT digest <=> other").select("file", "node"))
        )
    return mismatches


def audit_replica(original: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Report corruption in a replica as (file, status, offset, length, target_uri, root, replica_root).

    A file with matching root hashes gets one `intact` row. Otherwise each mismatched record gets a row, with status
    `altered`, `missing` (offset only in the original) or `extra` (offset only in the replica). If a replica file is
    absent or empty, all its records are reported as missing.
    """

    def build_record_struct(alias: str) -> Column:
        return struct("length", "digest", "target_uri").alias(alias)

    def get_root_hashes(forest: MerkleForest, alias: str) -> DataFrame:
        return forest.levels[-1].select("file", lower(F.hex("digest")).alias(alias))

    leaves = find_mismatched_nodes(original, replica)[-1]
    expected = (
        _filter_by_parents(original.records, leaves)
        .select("file", "offset", build_record_struct("ours"))
        .distinct()
    )
    actual = (
        _filter_by_parents(replica.records, leaves)
        .select("file", "offset", build_record_struct("theirs"))
        .distinct()
    )
    mismatches = expected.join(actual, ["file", "offset"], "full").filter(
        "NOT ours.digest <=> theirs.digest"
    )
    status = (
        when(isnull("theirs"), "missing")
        .when(isnull("ours"), "extra")
        .otherwise("altered")
    )
    diffs = mismatches.select(
        "file",
        "offset",
        status.alias("status"),
        coalesce("ours", "theirs").alias("record"),
    )
    files = get_root_hashes(original, "root").join(
        get_root_hashes(replica, "replica_root"), "file", "full"
    )
    return files.join(diffs, "file", "left").select(
        *("file", coalesce("status", lit("intact")).alias("status")),
        *("offset", "record.length", "record.target_uri", "root", "replica_root"),
    )


def audit_folders(
    spark: SparkSession, original: str, replica: str, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Run `audit_replica` on the WARC files in the `original` and `replica` folders. Empty folders yield no rows."""
    return audit_replica(
        *(
            build_merkle_forest(hash_records(spark, folder), leaf_bytes)
            for folder in (original, replica)
        )
    )


def _filter_by_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
    return children.join(parents.toDF("file", "parent"), ["file", "parent"], "semi")
