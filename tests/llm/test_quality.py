import re
from collections import Counter

import numpy as np
import pytest

from tapcast.llm import quality, queries
from tapcast.llm.boosted_trees import fit_ensemble
from tests.llm.corpora import edge_case_rows, generate_text, table

# Transformations that turn synthetic text into low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
)


def expected_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_duplicate_lines,
        n_repeated_words,
        failed,
    )


@pytest.fixture(scope="module")
def noisy_sample():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (2000, 3))
    signal = (
        features[:, 0]
        + np.sin(9 * features[:, 0])
        - features[:, 1]
        + 2 * features[:, 2] ** 2
        - 0.6
    )
    return features, (signal + rng.normal(0, 0.3, 2000) > 0).astype(float)


def test_scores_respect_monotonic_constraints(noisy_sample):
    def compute_score_deltas(model, feature_index: int) -> np.ndarray:
        grid = np.repeat(noisy_sample[0][:50, None, :], 200, axis=1)
        grid[:, :, feature_index] = np.linspace(-1, 1, 200)
        return np.diff(model.probability(grid.reshape(-1, 3)).reshape(50, 200))

    model = fit_ensemble(*noisy_sample, [1, -1, 0])
    assert (
        compute_score_deltas(model, 0).min() >= 0
        and compute_score_deltas(model, 1).max() <= 0
    )
    assert (
        compute_score_deltas(model, 2).min() < 0 < compute_score_deltas(model, 2).max()
    )
    assert compute_score_deltas(fit_ensemble(*noisy_sample, [0, 0, 0]), 0).min() < -0.05


def test_vectorized_scoring_matches_tree_traversal(noisy_sample):
    model = fit_ensemble(*noisy_sample, [1, -1, 0])

    def traverse_tree(node: int, row: np.ndarray) -> float:
        while model.left[node] != node:
            node = (
                model.left
                if row[model.feature[node]] <= model.threshold[node]
                else model.right
            )[node]
        return model.value[node]

    rows = noisy_sample[0][:40]
    margins = np.array(
        [sum(traverse_tree(root, row) for root in model.roots) for row in rows]
    )
    assert model.probability(rows) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_drops_only_low_quality_documents_in_holdout_set(spark):
    rows = [
        (
            doc_id,
            (
                TEXT_CORRUPTIONS[doc_id % 2](generate_text(doc_id))
                if doc_id % 3 == 0
                else generate_text(doc_id)
            ),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (5000, 0),
    ]
    docs_df = table(spark, rows)
    model = quality.fit_quality_model(
        docs_df, table(spark, labels, "doc_id long, quality int"), max_rows=150
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.filter("doc_id >= 200").collect()} == {
        doc_id for doc_id in range(200, 400) if doc_id % 3
    }


def test_applies_only_heuristic_rules_without_labels(spark):
    repeated_phrase = " ".join(f"w{i}" for i in range(15))
    rows = edge_case_rows() + [
        (1, "a\n \na\n \na\r\n<é> | 5%\na"),
        (2, f"{repeated_phrase} {generate_text(2, 30)} {repeated_phrase}"),
        (3, f"{repeated_phrase} {generate_text(2, 29)} {repeated_phrase}"),
        (4, generate_text(4, 49)),
        (5, generate_text(5, 50)),
    ]
    docs_df = table(spark, rows)
    model = quality.fit_quality_model(
        docs_df, table(spark, [], "doc_id long, quality int")
    )
    actual = quality.score_quality(docs_df, model).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *expected_statistics(text)) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in actual)
    assert {row.doc_id for row in actual if row.kept} & {1, 2, 3, 4, 5} == {2, 5}


def test_job_computes_exact_statistics_without_shuffle(spark, small_data, documents):
    result_df = queries.quality_verdicts(spark, small_data)
    expected = {
        (row.doc_id, *expected_statistics(row.text)) for row in documents.collect()
    }
    assert {row[:7] for row in result_df.collect()} == expected
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
