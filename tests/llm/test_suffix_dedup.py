import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapcast.llm import queries, suffix_sort
from tapcast.llm.suffix_dedup import remove_repeated_spans
from tests.llm.corpora import edge_case_rows, generate_text, table


def brute_force_dedup(rows, min_length):
    """Yield the document ID, size in bytes, number of removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[i : i + min_length]
        for data in texts
        for i in range(len(data) - min_length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - min_length + 1):
            if window_counts[data[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = True
        n_spans = np.count_nonzero(np.diff(duplicate_mask.astype(int), prepend=0) == 1)
        yield doc_id, len(data), n_spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def run_suffix_dedup(spark, rows, min_length, **options):
    deduped_rows = remove_repeated_spans(
        table(spark, rows), min_length, **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept))
        for row in deduped_rows
    )


def sort_all_suffixes(text: bytes, depth: int, **options):
    starts = np.arange(len(text) - depth + 1)
    return suffix_sort.sort_suffixes(
        np.frombuffer(text, np.uint8), starts, np.zeros_like(starts), depth, **options
    )


def assert_sorted(text: bytes, depth: int, result):
    windows = [text[i : i + depth] for i in range(len(text) - depth + 1)]
    assert [windows[i] for i in result.order] == sorted(set(windows))
    assert sorted([*result.order, *result.twins]) == list(range(len(windows)))
    assert all(
        windows[duplicate] == windows[match]
        for duplicate, match in zip(result.twins, result.partners)
    )


@settings(deadline=None)
@given(
    st.text("ab\x00ÿ", min_size=12, max_size=150).map(str.encode), st.integers(1, 12)
)
def test_mergesort_orders_suffixes_lexicographically(text, depth):
    assert_sorted(text, depth, sort_all_suffixes(text, depth))


def test_sort_retries_on_hash_collision(monkeypatch):
    check_results = []
    verify = suffix_sort._holds_on_bytes
    monkeypatch.setattr(
        suffix_sort,
        "_holds_on_bytes",
        lambda *args: check_results.append(verify(*args)) or check_results[-1],
    )
    for seed in range(10):
        text = bytes(random.Random(seed).choices(b"abc", k=60))
        assert_sorted(text, 8, sort_all_suffixes(text, 8, prime=257))
    assert not all(check_results)


def test_repeated_spans_overlaps_and_edge_cases_match_brute_force(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=400))
    rows = edge_case_rows() + [
        (1, f"{generate_text(1)}[{passage}]{generate_text(2)}"),
        (2, f"({passage})"),
        (3, f"<{passage[:399]}>"),
        (4, generate_text(4) + passage[:200]),
        (5, passage[200:] + generate_text(5)),
        (6, "x" * 400),
        (7, "y" * 401),
        (8, "abc" * 134),
        (9, "def" * 134 + "d"),
        (10, f"{generate_text(10)}|{generate_text(11)}|{generate_text(10)}"),
        (11, "é" + generate_text(12) + "é"),
        (12, "ĩ" + generate_text(12) + "è"),
    ]
    actual = run_suffix_dedup(spark, rows, 400)
    assert actual == Counter(brute_force_dedup(rows, 400))
    assert {(2, 402, 1, b"()"), (6, 400, 0, b"x" * 400), (7, 401, 1, b"")} <= set(
        actual
    )


@pytest.mark.parametrize("length, shard_bytes", [(1, 50), (7, 60), (50, 400)])
def test_skewed_keys_exceeding_shard_size_match_brute_force(spark, length, shard_bytes):
    rng = random.Random(length)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 12)))

    rows = [
        (i, generate_noise() + generate_text(0, 9)[: length - 3] + generate_noise())
        for i in range(150)
    ]
    rows += [(200 + i, generate_text(1, 20)) for i in range(40)] + [
        (300, "xy" * 300),
        (301, "Q"),
    ]
    assert run_suffix_dedup(spark, rows, length, shard_bytes=shard_bytes) == Counter(
        brute_force_dedup(rows, length)
    )


def test_deduplicates_periodic_text_exceeding_shard_size(spark):
    rows = [(1, "<" + "ab" * 1_500_000 + ">"), (2, "(" + "z" * 2_000_000 + ")")]
    assert run_suffix_dedup(spark, rows, 400) == Counter(
        [(1, 3_000_002, 1, b"<>"), (2, 2_000_002, 1, b"()")]
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_suffix_dedup(spark, [], 400)


def test_job_counts_and_digests_match_brute_force(spark, small_data, documents):
    expected = brute_force_dedup(documents.select("doc_id", "text").collect(), 400)
    assert sorted(
        map(tuple, queries.repeated_passage_removal(spark, small_data).collect())
    ) == sorted(
        (
            doc_id,
            size,
            size - len(remaining),
            n_spans,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, n_spans, remaining in expected
    )
