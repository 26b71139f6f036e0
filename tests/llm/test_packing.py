import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tapcast.llm import queries
from tapcast.llm.packing import (
    SEQUENCE_LENGTHS,
    pack_best_fit,
    plan_packing,
    build_packed_sequences,
    estimate_sequence_costs,
)
from tests.llm.corpora import edge_case_rows, generate_text, table


@given(st.lists(st.integers(1, 64)).map(sorted))
def test_bins_are_packed_contiguously_with_minimal_capacity(sizes):
    bins, offsets, capacities = pack_best_fit(
        sizes, estimate_sequence_costs([8, 16, 64])
    )
    for bin_index, capacity in enumerate(capacities):
        load = 0
        for offset, size in sorted(
            (offsets[i], size) for i, size in enumerate(sizes) if bins[i] == bin_index
        ):
            assert offset == load
            load += size
        assert capacity == min(size for size in (8, 16, 64) if size >= load)


def test_uses_best_fit_rather_than_first_fit():
    assert pack_best_fit([1, 4, 5, 7], {10: 1})[0] == [1, 1, 1, 0]


def test_selects_bin_capacity_by_cost_and_shrinks_last_bin():
    assert pack_best_fit([5] * 8, {10: 10, 20: 15})[2] == [20, 20]
    assert pack_best_fit([5] * 8, {10: 10, 20: 25})[2] == [10] * 4
    # The second large bin is opened for the small items, but best fit then assigns them to the first bin.
    assert pack_best_fit([3, 4, 9, 13], {10: 10, 20: 15}) == (
        [0, 0, 1, 0],
        [17, 13, 0, 0],
        [20, 10],
    )


def test_mixed_sequence_lengths_cost_less_than_fixed_length():
    rng = random.Random(0)
    costs = estimate_sequence_costs()
    sizes = sorted(min(8192, 1 + int(rng.lognormvariate(6.5, 1))) for _ in range(3000))
    assert (
        sum(costs[size] for size in pack_best_fit(sizes, costs)[2])
        < costs[8192] * sum(sizes) / 8192
    )


def test_per_word_token_count_matches_encoded_length(spark, tokenizer):
    rng = random.Random(0)
    alphabet = [*"   \n\t\x0b\x85\xa0\u2028\x1c", "a", "the", "'s", "'", "1", "é", "."]
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randint(0, 9))))
        for doc_id in range(3000)
    ]
    counts_df = table(spark, rows).select(
        tokenizer.count(col("text")), F.size(tokenizer.encode(col("text")))
    )
    assert all(count == size for count, size in counts_df.collect())


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    docs_df = table(
        spark,
        edge_case_rows()
        + [
            (doc_id, generate_text(doc_id, 1 + doc_id * 7 % 150))
            for doc_id in range(150)
        ],
    )
    token_ids = tokenizer.encode(col("text"))
    plan_df = plan_packing(
        docs_df,
        tokenizer.count(col("text")),
        estimate_sequence_costs([64, 256, 512]),
        shard_pieces=60,
    )
    sequences = {
        row.sequence_id: row
        for row in build_packed_sequences(
            docs_df, token_ids, plan_df, pad_id=-1
        ).collect()
    }
    restored = {}
    for chunk in plan_df.orderBy("token_start").collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            len(sequence.token_ids) == chunk.capacity
            and chunk.offset in sequence.boundaries
        )
        assert sequence.token_ids.count(-1) == chunk.capacity - chunk.sequence_tokens
        assert chunk.token_start % 512 == 0
        tokens = sequence.token_ids[chunk.offset : chunk.offset + chunk.n_tokens]
        restored.setdefault((chunk.doc_id, chunk.content, chunk["copy"]), []).extend(
            tokens
        )
    expected = Counter(
        (doc_id, tuple(tokens))
        for doc_id, tokens in docs_df.select("doc_id", token_ids).collect()
    )
    assert (
        Counter((key[0], tuple(tokens)) for key, tokens in restored.items()) == expected
    )


def test_skips_rows_without_tokens_and_validates_sequence_lengths(spark):
    assert plan_packing(table(spark, [(1, None), (2, "")]), length("text")).isEmpty()
    with pytest.raises(ValueError):
        plan_packing(table(spark, []), length("text"), {})


def test_job_packs_all_documents_with_little_padding(spark, small_data, documents):
    plan_df = queries.sequence_packing(spark, small_data).toPandas()
    sequences_df = plan_df.drop_duplicates("sequence_id")
    assert plan_df.doc_id.nunique() == documents.count() and set(
        plan_df.capacity
    ) <= set(SEQUENCE_LENGTHS)
    assert (
        plan_df.n_tokens.sum()
        == sequences_df.sequence_tokens.sum()
        > 0.97 * sequences_df.capacity.sum()
    )
