"""Exact substring deduplication across a corpus, using a sharded suffix array.

A *window* is the first `min_length` bytes of a suffix. Its *key* is its minimizer, the smallest hash of its
n-grams, so equal windows have equal keys, and consecutive windows with the same key form *runs*. Spark counts the
keys, extracts the runs whose key occurs more than once, and partitions them into shards by key. Each shard sorts
its suffixes using hash comparisons and marks windows that compare equal as repeated.

A hot key that is too large for one shard is salted across several. Windows that remain distinct in those shards
are rekeyed with longer n-grams and sorted again. The last pass hashes the whole window, so no repeat is missed.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    first,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tapcast.llm.corpus import (
    DOC_KEY_TYPE,
    doc_key,
    materialize,
    iter_text_slices,
    text_or_empty,
)
from tapcast.llm.suffix_sort import find_run_starts, sort_suffixes
from tapcast.operators.layout import repartition_by_keys

SHARD_BYTES = 1 << 20
_HASH_BASE = 0x9E3779B97F4A7C15
_KEY_STEP = 1 << 15
_MAX_RUN_LENGTH = 1 << 16
_RUNS_TYPE = "array<struct<start: int, windows: int, key: bigint, periodic: boolean>>"
_SORTED_SHARD_SCHEMA = f"doc {DOC_KEY_TYPE}, origin int, repeats array<struct<start: int, windows: int>>, data binary, runs {_RUNS_TYPE}"


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_length`-byte substring that also occurs at any other position.

    Returns one row per input row: doc_id, n_bytes, spans (the removed byte ranges, sorted), kept (the remaining
    bytes) and text (those bytes decoded, with U+FFFD where a removal split a character). All occurrences are
    removed, including the first, and duplicate rows count as occurrences. Null text is treated as empty, null is a
    valid id, and other columns are ignored. `shard_bytes` sets the size of each sort and does not affect the result.
    """
    texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("data"))
    repeated_spans = find_repeated_spans(docs, min_length, shard_bytes)
    spans = coalesce("spans", array().cast(repeated_spans.schema["spans"].dataType))
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length("data")))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring("data", start + 1, end - start).cast("string"),
    )
    # Avoid a broadcast join: the spans grow with the corpus, and their compressed files understate their size.
    deduplicated = texts.join(repeated_spans.hint("merge"), "doc", "left").select(
        "doc.doc_id",
        length("data").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        array_join(gaps, "").cast("binary").alias("kept"),
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def find_repeated_spans(
    docs: DataFrame, min_length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each document with repeats (`doc`) and its maximal repeated byte ranges (`spans` of start and end)."""
    if min_length < 1:
        raise ValueError("min_length must be at least 1.")
    ngram_sizes = [(min_length + 1) // 2, min_length - min_length // 25, min_length]
    texts = docs.select(
        doc_key(), lit(0).alias("origin"), text_or_empty().cast("binary").alias("data")
    )
    texts = texts.filter(length("data") >= min_length)
    keyed_runs = materialize(
        texts.select(
            "doc",
            "origin",
            _compute_runs_column(col("data"), min_length, ngram_sizes[0]).alias("runs"),
        )
    )
    repeats = []
    for next_ngram_size in [*ngram_sizes[1:], None]:
        segments = _shard_candidate_runs(
            texts,
            keyed_runs,
            min_length,
            shard_bytes,
            may_split=next_ngram_size is not None,
        )
        sorted_shards = materialize(_sort_shards(segments, min_length, next_ngram_size))
        repeats.append(sorted_shards.select("doc", "origin", inline("repeats")))
        texts = keyed_runs = sorted_shards.filter(size("runs") > 0)
        if keyed_runs.isEmpty():
            break
    return materialize(_merge_windows(reduce(DataFrame.union, repeats), min_length))


def _shard_candidate_runs(
    texts: DataFrame,
    keyed_runs: DataFrame,
    window_size: int,
    shard_bytes: int,
    may_split: bool,
) -> DataFrame:
    """Extract the bytes of every run whose key indicates a possible duplicate window, and assign it a shard."""
    runs = keyed_runs.select("doc", "origin", inline("runs"))
    run_bytes = col("windows") + (window_size - 1)
    n_salts = ceil(F.sum(run_bytes) / shard_bytes) if may_split else lit(1)
    key_stats = runs.groupBy("key").agg(
        F.sum(1 + col("periodic").cast("int")).alias("uses"),
        F.sum(run_bytes).alias("bytes"),
        n_salts.alias("salts"),
    )
    candidate_keys = materialize(key_stats.filter("uses > 1"))
    n_shards = 1 + (candidate_keys.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes
    shard = pmod(
        pmod(xxhash64("key"), n_shards)
        + pmod(xxhash64("doc", "origin", "start"), "salts"),
        n_shards,
    )
    run = struct(
        "start",
        "windows",
        "key",
        shard.alias("shard"),
        (col("salts") > 1).alias("split"),
    )
    # A single key with a fixed type, even when `origin` is a literal, lets the aggregate and the join share a shuffle.
    join_key = (
        struct("doc", "origin")
        .cast(f"struct<doc: {DOC_KEY_TYPE}, origin: int>")
        .alias("place")
    )
    candidate_runs = materialize(
        runs.join(candidate_keys, "key")
        .groupBy(join_key)
        .agg(collect_set(run).alias("runs"))
    )

    # Two copies of a duplicate row are enough to detect all of its repeats.
    distinct_texts = texts.groupBy(join_key).agg(
        first("data").alias("data"), count("*").alias("copies")
    )
    runs = when(col("copies") > 1, concat("runs", "runs")).otherwise(col("runs"))
    runs_with_text = distinct_texts.join(candidate_runs.hint("merge"), "place").select(
        "place.*", "data", inline(runs)
    )
    return runs_with_text.select(
        *("shard", "key", "split", "doc"),
        (col("origin") + col("start")).alias("origin"),
        substring("data", col("start") + 1, run_bytes).alias("data"),
    )


def _sort_shards(
    segments: DataFrame, window_size: int, next_ngram_size: int | None
) -> DataFrame:
    """Return each segment's repeated windows and, for salted keys, new runs of the windows left in the suffix array."""

    def sort_shard(shard: pa.Table) -> pa.Table:
        texts = shard["data"].combine_chunks()
        data, offsets, starts = _build_windows(texts, window_size)
        window_counts = np.diff(offsets) - (window_size - 1)
        keys = np.repeat(shard["key"].to_numpy().view(np.uint64), window_counts)
        suffixes = sort_suffixes(
            data, *_bucket_suffixes(data, starts, keys, window_size), window_size
        )

        is_repeated = np.zeros(len(data), bool)
        is_repeated[suffixes.twins] = is_repeated[suffixes.partners] = True
        is_salted = shard["split"].combine_chunks()
        needs_rekey = np.zeros(len(data), bool)
        needs_rekey[suffixes.order] = True
        needs_rekey &= np.repeat(
            is_salted.to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        repeat_starts = np.flatnonzero(is_repeated)
        return pa.table(
            {
                "doc": shard["doc"].cast(
                    pa.struct({"doc_id": pa.int64(), "content": pa.int64()})
                ),
                "origin": shard["origin"],
                "repeats": _group_runs_by_text(
                    offsets, repeat_starts, _find_run_boundaries(offsets, repeat_starts)
                ),
                "data": pc.if_else(is_salted, texts, None),
                "runs": _build_keyed_runs(
                    data,
                    offsets,
                    np.flatnonzero(needs_rekey),
                    window_size,
                    next_ngram_size or window_size,
                ),
            }
        )

    return (
        repartition_by_keys(segments, ["shard"], waves=2)
        .groupBy("shard")
        .applyInArrow(sort_shard, _SORTED_SHARD_SCHEMA)
    )


def _merge_windows(repeats: DataFrame, window_size: int) -> DataFrame:
    start = col("origin") + col("start")
    ranges = repeats.select(
        "doc",
        start.alias("start"),
        (start + col("windows") + (window_size - 1)).alias("end"),
    )
    window_spec = Window.partitionBy("doc").orderBy("start", "end")
    is_new_span = col("start") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = ranges.withColumn("opens", is_new_span).withColumn(
        "span", count_if("opens").over(window_spec)
    )
    spans = numbered.groupBy("doc", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _compute_runs_column(data: Column, window_size: int, ngram_size: int) -> Column:
    @arrow_udf(_RUNS_TYPE)
    def compute_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, 1 << 19):
            yield _build_keyed_runs(
                *_build_windows(texts, window_size), window_size, ngram_size
            )

    return compute_runs(data)


def _build_windows(
    texts: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, the text offsets and the start offset of every window."""
    texts = texts.cast(pa.large_binary())
    _, raw_offsets, data_buffer = texts.buffers()
    raw_offsets = np.frombuffer(raw_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    offsets = raw_offsets - raw_offsets[0]
    window_counts = np.diff(offsets) - (window_size - 1)
    starts = np.arange(window_counts.sum()) + np.repeat(
        np.arange(len(texts)) * (window_size - 1), window_counts
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[raw_offsets[0] : raw_offsets[-1]],
        offsets,
        starts,
    )


def _build_keyed_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    window_size: int,
    ngram_size: int,
) -> pa.Array:
    """Group the windows at `starts` into runs for each text. Only a `periodic` run can contain duplicate windows."""
    keys, first_is_min = _compute_window_keys(
        data if len(starts) else data[:0], window_size, ngram_size
    )
    keys = keys[starts]
    first_is_min = first_is_min[starts]
    run_starts = _find_run_boundaries(offsets, starts, keys)
    # If a run continues past a window whose first n-gram is the minimizer, a second n-gram has the same hash.
    first_is_min[run_starts - 1] = False
    periodic = np.logical_or.reduceat(first_is_min, run_starts)
    return _group_runs_by_text(
        offsets,
        starts,
        run_starts,
        key=keys[run_starts].view(np.int64),
        periodic=periodic,
    )


def _compute_window_keys(
    data: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum n-gram hash of the window at each position, and whether its first n-gram has that hash."""
    n_windows = max(len(data) - window_size + 1, 0)
    keys = np.empty(n_windows, np.uint64)
    first_is_min = np.empty(n_windows, bool)
    powers, inverses = (
        np.cumprod(np.full(min(n_windows, _KEY_STEP) + window_size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    powers *= np.uint64(_HASH_BASE)
    for start in range(0, n_windows, _KEY_STEP):
        chunk = data[start : start + _KEY_STEP + window_size - 1]
        prefix = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix[1:])
        minima = hashes = (prefix[ngram_size:] - prefix[:-ngram_size]) * inverses[
            : len(chunk) - ngram_size + 1
        ]
        covered = 1
        while step := min(covered, window_size - ngram_size + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        keys[start : start + _KEY_STEP], first_is_min[start : start + _KEY_STEP] = (
            minima,
            minima == hashes[: len(minima)],
        )
    return keys, first_is_min


def _bucket_suffixes(
    data: np.ndarray, starts: np.ndarray, keys: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket suffixes by key and first eight bytes. Return their offsets and bucket ids, sorted by bucket."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    prefixes = np.ndarray(len(data), "<u8", padded, strides=1)[starts] & np.uint64(
        256 ** min(window_size, 8) - 1
    )
    offset_bits = np.uint64(len(data).bit_length())
    packed = np.sort(
        (keys ^ prefixes) * np.uint64(_HASH_BASE) >> offset_bits << offset_bits
        | starts.view(np.uint64)
    )
    buckets = packed >> offset_bits
    return (packed ^ buckets << offset_bits).view(np.int64), buckets


def _find_run_boundaries(
    offsets: np.ndarray, starts: np.ndarray, *keys: np.ndarray
) -> np.ndarray:
    """Return the indices in `starts` where runs begin: at a gap, a key change, a new text or the run length limit."""
    long_text_indices = np.flatnonzero(np.diff(offsets) > _MAX_RUN_LENGTH)
    split_points = [
        np.arange(offsets[i], offsets[i + 1], _MAX_RUN_LENGTH)
        for i in long_text_indices
    ]
    boundaries = np.searchsorted(starts, np.concatenate([offsets, *split_points]))
    return np.union1d(
        find_run_starts(starts - np.arange(len(starts)), *keys),
        boundaries[boundaries < len(starts)],
    )


def _group_runs_by_text(
    offsets: np.ndarray,
    starts: np.ndarray,
    run_starts: np.ndarray,
    **fields: np.ndarray,
) -> pa.Array:
    """Group the runs that begin at `starts[run_starts]` into one list per text."""
    list_offsets = np.searchsorted(starts[run_starts], offsets)
    fields = {
        "start": (
            starts[run_starts] - np.repeat(offsets[:-1], np.diff(list_offsets))
        ).astype(np.int32),
        "windows": np.diff(run_starts, append=len(starts)).astype(np.int32),
        **fields,
    }
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
