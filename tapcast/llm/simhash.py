"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, lit, struct

from tapcast.llm.components import connected_components
from tapcast.llm.corpus import (
    doc_key,
    materialize,
    take,
    iter_text_slices,
    text_or_empty,
)
from tapcast.llm.gray_index import SHARD_SIZE, find_hamming_edges

HASH_SEED = 42


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit fingerprint of a non-null text: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprint(data: bytes) -> np.int64:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    @arrow_udf("long")
    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(map(compute_fingerprint, texts.to_pylist()), pa.int64())

    return fingerprint_batches(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each input row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. Null and blank texts share fingerprint 0. Null ids are linked like any other, but
    `component_id` is null only if the group has no non-null id. Other columns are ignored. `shard_size` does not
    affect the result.
    """
    fingerprints, groups = _cluster_fingerprints(
        docs, shingle_words, max_distance, shard_size
    )
    labelled = fingerprints.join(groups, "fingerprint")
    return labelled.select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the smallest id.

    All columns are preserved. Ties between rows with the same id are broken by content.
    """
    _, groups = _cluster_fingerprints(docs, shingle_words, max_distance, shard_size)
    representatives = groups.filter("fingerprint = root").select(
        col("first").alias("doc"), lit(1).alias("copies")
    )
    return take(docs, doc_key(), representatives)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return (doc, fingerprint) rows, and each fingerprint's component `root` and representative document (`first`)."""
    fingerprints = materialize(
        docs.select(
            doc_key(), simhash(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    roots = connected_components(
        find_hamming_edges(fingerprints, max_distance, shard_size)
    ).toDF("fingerprint", "root")
    nulls_last = struct(isnull("doc.doc_id").alias("unnamed"), "doc")
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    components = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = components.groupBy("root").agg(
        F.min("first")["doc"].alias("first")
    )
    return fingerprints, components.drop("first").join(representatives, "root")
