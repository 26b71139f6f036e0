from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from tapcast.llm import queries
from tapcast.llm.mixing import (
    MixtureConfig,
    sample_mixture,
    build_mixing_schedule,
    with_temperature_weights,
)
from tests.llm.corpora import table

SCHEMA = "doc_id long, text string, source string"
TOKENS = np.array([100, 900, 4000, 95_000])


def entropy(weights) -> float:
    return -np.sum(weights * np.log(weights))


def compute_weights(spark, **settings):
    sources_df = spark.createDataFrame(zip(TOKENS.tolist()), "tokens long")
    return (
        with_temperature_weights(sources_df, MixtureConfig(**settings))
        .orderBy("tokens")
        .toPandas()
    )


@pytest.fixture(scope="module")
def rows():
    doc_counts = {"web": 900, "books": 120, "": 40, None: 15}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    edge_cases = [
        (None, "x" * 9, "books"),
        (5000, None, "web"),
        (5001, "", "void"),
        *[(5002, "twice", None)] * 2,
    ]
    return [
        (doc_id, "x" * (5 + doc_id * 13 % 40), source)
        for doc_id, source in enumerate(sources)
    ] + edge_cases


def test_exponent_achieves_target_entropy(spark):
    weights_df = compute_weights(spark, target_entropy=1.0, max_epochs=1000)
    raw_weights = TOKENS ** weights_df.exponent[0]
    assert list(weights_df.weight) == pytest.approx(raw_weights / raw_weights.sum())
    assert entropy(weights_df.weight) == pytest.approx(1.0, abs=1e-5)


def test_max_epochs_limits_upsampling(spark):
    weights_df = compute_weights(
        spark, target_entropy=1.0, max_epochs=3, budget_tokens=50_000
    )
    assert (weights_df.budget / weights_df.tokens).max() == pytest.approx(
        3, abs=0.01
    ) and entropy(weights_df.weight) < 1.0
    with pytest.raises(ValueError):
        compute_weights(spark, max_epochs=3, budget_tokens=300_001)


def test_keeps_source_proportions_when_entropy_exceeds_target(spark):
    assert list(compute_weights(spark, target_entropy=0.1).budget) == list(TOKENS)


def test_schedule_fills_each_source_budget_epoch_by_epoch(spark, rows):
    docs_df = table(spark, rows, SCHEMA)
    config = MixtureConfig(block_docs=4)
    schedule_df = build_mixing_schedule(docs_df, length("text"), config).toPandas()
    total_tokens = sum(len(text or "") for _, text, _ in rows)
    assert (
        schedule_df.source.nunique(dropna=False) == 4
        and schedule_df.position.between(0, 1).all()
    )
    for _, group in schedule_df.sort_values("position").groupby("source", dropna=False):
        budget = group.weight.iloc[0] * total_tokens
        assert abs(group.n_tokens.sum() - budget) <= 23
        assert list(group.position) == pytest.approx(
            list((group.n_tokens.cumsum() - group.n_tokens / 2) / round(budget))
        )
        all_ids = Counter(
            -1 if doc_id is None else doc_id
            for doc_id, text, source in rows
            if source == group.source.iloc[0] and text
        )
        for epoch, epoch_df in group.groupby("epoch"):
            sampled_ids = Counter(epoch_df.doc_id.fillna(-1))
            assert (
                sampled_ids == all_ids
                if epoch < group.epoch.max()
                else sampled_ids <= all_ids
            )
    assert (
        schedule_df.epoch.max() == 3
        and schedule_df[schedule_df.source == "web"].epoch.max() == 0
    )

    mixed_df = sample_mixture(docs_df.repartition(5), length("text"), config)
    assert mixed_df.columns == docs_df.columns
    assert Counter(mixed_df.toPandas().doc_id.fillna(-1)) == Counter(
        schedule_df.doc_id.fillna(-1)
    )


def test_different_seeds_sample_different_documents(spark, rows):
    docs_df = table(spark, rows, SCHEMA)
    first_df, second_df = (
        build_mixing_schedule(docs_df, length("text"), MixtureConfig(seed=seed)).select(
            "doc_id"
        )
        for seed in (1, 2)
    )
    assert not first_df.subtract(second_df).isEmpty()


def test_job_moves_source_weights_toward_uniform(
    spark, small_data, documents, tokenizer
):
    token_counts = (
        documents.select("source", tokenizer.count(col("text")).alias("n"))
        .toPandas()
        .groupby("source")
        .n.sum()
    )
    weights = (
        queries.source_mixture(spark, small_data)
        .toPandas()
        .groupby("source")
        .weight.first()
    )
    assert entropy(weights) == pytest.approx(
        0.25 * entropy(token_counts / token_counts.sum())
        + 0.75 * np.log(len(token_counts)),
        abs=1e-5,
    )
