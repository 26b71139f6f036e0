"""Best-fit packing of documents into training sequences with multiple allowed lengths."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tapcast.llm.corpus import doc_key, with_duplicate_index, materialize
from tapcast.operators.layout import repartition_by_keys

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 4096
_PLAN_SCHEMA = (
    "sequence_id long, capacity int, sequence_tokens int, offset int, "
    "doc_id long, content long, copy long, token_start long, n_tokens int"
)


def estimate_sequence_costs(
    capacities: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_scale: float = 32768,
) -> dict[int, float]:
    """Estimate the training cost of each sequence length: fixed overhead, per-token cost and quadratic attention."""
    return {
        capacity: overhead + capacity + capacity**2 / attention_scale
        for capacity in capacities
    }


def plan_packing(
    docs: DataFrame,
    n_tokens: Column,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every row's tokens to sequences whose lengths are chosen from the keys of `costs`.

    Documents are split only if they exceed the maximum sequence length. Pieces are hash-partitioned into shards of
    about `shard_pieces`, regardless of source, and each shard is packed with `pack_best_fit`. Returns one row per
    piece with:

    - its sequence: sequence_id, capacity and sequence_tokens (the token count excluding padding);
    - its `offset` in that sequence;
    - its document: doc_id, content (a hash of the text) and copy, since duplicate rows are packed separately;
    - its token range: token_start and n_tokens.

    Rows whose `n_tokens` is null or 0 are skipped. Rows with null IDs are included, ties are broken by ID and
    content, and other columns are ignored.
    """
    costs = dict(estimate_sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "Packing needs at least one sequence length, and all must be positive."
        )
    max_length = max(costs)

    def pack_shard(pieces: pa.Table) -> pa.Table:
        sort_keys = ("n_tokens", "doc_id", "content", "copy", "token_start")
        pieces = pieces.sort_by([(key, "ascending") for key in sort_keys])
        sizes = pieces["n_tokens"].to_numpy()
        bin_ids, offsets, capacities = map(
            np.array, pack_best_fit(sizes.tolist(), costs)
        )
        assignments = {
            "sequence_id": pieces["shard"].to_numpy() << 32 | bin_ids,
            "capacity": capacities[bin_ids].astype(np.int32),
            "sequence_tokens": np.bincount(bin_ids, sizes)[bin_ids].astype(np.int32),
            "offset": offsets.astype(np.int32),
        }
        return pa.table(
            assignments
            | {name: pieces[name] for name in pieces.column_names if name != "shard"}
        )

    lengths = materialize(
        docs.select(doc_key(), n_tokens.cast("long").alias("length"))
    ).filter("length > 0")
    n_shards = (
        1
        + (lengths.agg(F.sum(ceil(col("length") / max_length))).first()[0] or 0)
        // shard_pieces
    )
    token_starts = explode(sequence(lit(0), col("length") - 1, lit(max_length)))
    split_docs = with_duplicate_index(lengths).withColumn("token_start", token_starts)
    pieces = split_docs.select(
        pmod(xxhash64("doc", "copy", "token_start"), n_shards).alias("shard"),
        *("doc.*", "copy", "token_start"),
        least(col("length") - col("token_start"), lit(max_length))
        .cast("int")
        .alias("n_tokens"),
    )
    return (
        repartition_by_keys(pieces, ["shard"])
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLAN_SCHEMA)
    )


def build_packed_sequences(
    docs: DataFrame, token_ids: Column, plan: DataFrame, pad_id: int
) -> DataFrame:
    """Apply a `plan_packing` plan, returning sequence_id, padded token_ids and `boundaries` (piece start offsets)."""
    tokenized = docs.select(doc_key(), token_ids.alias("ids")).dropDuplicates(["doc"])
    pieces = plan.withColumn("doc", struct("doc_id", "content")).join(tokenized, "doc")
    piece_tokens = F.slice("ids", (col("token_start") + 1).cast("int"), col("n_tokens"))
    sorted_pieces = sort_array(
        collect_list(struct("offset", piece_tokens.alias("ids")))
    )
    sequences = pieces.groupBy("sequence_id", "capacity", "sequence_tokens").agg(
        sorted_pieces.alias("parts")
    )
    padding = array_repeat(lit(pad_id), col("capacity") - col("sequence_tokens"))
    padded = concat(flatten("parts.ids"), padding)
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        col("parts.offset").alias("boundaries"),
    )


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items using best-fit decreasing. Return each item's bin ID and offset, and each bin's capacity.

    `sizes` must be sorted in ascending order. Each item is assigned to the open bin, of any capacity, that leaves
    the least free space. If none fits, a new bin is opened with the capacity that has the lowest cost per token
    when greedily filled with the remaining items. Finally, each bin is resized to the cheapest capacity that fits
    its contents.
    """
    bin_ids = [0] * len(sizes)
    offsets = [0] * len(sizes)
    loads = []
    open_bins = []

    def estimate_cost_per_token(capacity: int, idx: int) -> float:
        free = capacity - sizes[idx]
        while idx := bisect_right(sizes, free, 0, idx):
            idx -= 1
            free -= sizes[idx]
        return costs[capacity] / (capacity - free)

    for idx, size in reversed(list(enumerate(sizes))):
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free, bin_id = open_bins.pop(best_fit_idx)
        else:
            _, free = min(
                (estimate_cost_per_token(capacity, idx), capacity)
                for capacity in costs
                if capacity >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids[idx], offsets[idx] = bin_id, loads[bin_id]
        loads[bin_id] += size
        insort(open_bins, (free - size, bin_id))
    capacities = [
        min((cost, capacity) for capacity, cost in costs.items() if capacity >= load)[1]
        for load in loads
    ]
    return bin_ids, offsets, capacities
