import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tapcast.llm import queries
from tapcast.llm.components import connected_components
from tapcast.llm.gray_index import find_hamming_edges, plan_shard_pairs
from tapcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import edge_case_rows, generate_text, table


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_component_roots(fingerprints, max_distance: int) -> dict[int, int]:
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return {value: min(group) for value, group in groups.items()}


def expected_groups(rows) -> Counter:
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = brute_force_component_roots(fingerprints, 2)
    min_id_by_root = {}
    for doc_id, value in sorted(
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ):
        min_id_by_root.setdefault(roots[value], doc_id)
    return Counter(
        (doc_id, value, min_id_by_root.get(roots[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    )


def random_walk_fingerprints(seed: int) -> list[int]:
    """Generate signed fingerprints from random walks (1-4 bit flips per step), plus a cluster sharing 56 bits."""
    rng, fingerprints = random.Random(seed), {0, 1 << 63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    fingerprints |= {value ^ rng.getrandbits(8) << 48 for _ in range(100)}
    return [value - (value >> 63 << 64) for value in fingerprints]


@pytest.mark.parametrize("distance, shard_size", [(2, 30), (3, 10_000)])
def test_hamming_index_components_match_brute_force(spark, distance, shard_size):
    fingerprints = random_walk_fingerprints(distance)
    edges_df = find_hamming_edges(
        spark.createDataFrame(zip(fingerprints * 2), "fingerprint long"),
        distance,
        shard_size,
    )
    expected = {
        value: root
        for value, root in brute_force_component_roots(fingerprints, distance).items()
        if value != root
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_shard_plan_bounds_shard_size_and_prunes_most_pairs(spark):
    shards_df, pairs_df = plan_shard_pairs(
        spark.createDataFrame(zip(random_walk_fingerprints(0)), "fingerprint long"),
        2,
        30,
    )
    shard_sizes = [len(row.members) for row in shards_df.collect()]
    assert max(shard_sizes) <= 30 and sum(shard_sizes) == len(
        random_walk_fingerprints(0)
    )
    assert pairs_df.count() < len(shard_sizes) ** 2 / 10


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


@pytest.fixture(scope="module")
def rows():
    long_text = generate_text(1, 4000)
    return edge_case_rows() + [
        (3, long_text),
        (2, long_text + " more"),
        (4, long_text.replace(" ", "\t").replace("k", "K")),
        (None, long_text),
    ]


def test_groups_match_brute_force_on_edge_cases(spark, rows):
    actual = find_near_duplicate_groups(table(spark, rows)).collect()
    assert Counter(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == expected_groups(rows)
    assert {row.doc_id for row in actual if row.component_id == 2} == {2, 3, 4, None}


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, rows):
    docs_df = table(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and deduped_df.exceptAll(docs_df).isEmpty()
    )
    id_counts = Counter(row.doc_id for row in deduped_df.select("doc_id").collect())
    assert id_counts == Counter([-5, 2, 900, 903, 904, 905, 906, 907, 908, 908, None])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).isEmpty()


def test_simhash_job_matches_brute_force(spark, small_data, documents):
    expected = expected_groups(documents.select("doc_id", "text").collect())
    actual = map(tuple, queries.simhash_groups(spark, small_data).collect())
    assert sorted(actual) == sorted(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )
