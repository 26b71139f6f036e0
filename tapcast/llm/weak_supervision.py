"""Weak supervision: learn from labeler votes without ground truth labels.

Every pass over the data runs in Spark. Only per-parameter aggregates are collected to the driver.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_union,
    col,
    count,
    exp,
    explode,
    from_json,
    lit,
    pmod,
    posexplode,
    size,
    tanh,
    transform,
    when,
    zip_with,
)

from tapcast.llm.corpus import materialize

NUM_HASH_BUCKETS = 2048
_RELIABILITY_RANGE = (0.55, 0.99)
_PRIOR_VOTES = 50
_REG_PARAM = 2.0

# Labelers that inspect the same span are not independent, so their agreement overstates their reliability.
# The priors therefore keep this weight, as a fraction of the vote count, regardless of corpus size.
_CLASS_PRIOR = 0.25


class WeakSupervisionModel(NamedTuple):
    """Estimated labeler accuracies, plus logistic regression weights for each vote and hashed feature."""

    reliabilities: list[float]
    weights: list[float]

    def probability(self, votes: Column, hashed_features: Column) -> Column:
        """Return the predicted probability of the positive class."""
        return _predict_probability(
            _build_feature_indices(votes, hashed_features), self.weights
        )


def hash_features(features: Column, group: Column) -> Column:
    """Hash an array of string features to bucket indices, namespaced by `group` and array position."""
    return transform(
        features, lambda feature, i: pmod(F.hash(group, i, feature), NUM_HASH_BUCKETS)
    )


def fit_weak_supervision_model(
    examples: DataFrame,
    priors: Sequence[float],
    em_steps: int = 8,
    classifier_steps: int = 6,
) -> WeakSupervisionModel:
    """Fit on all `examples`, using `votes` (per labeler: 1, -1, or 0 to abstain) and `slots` (from `hash_features`).

    Duplicate examples are aggregated into counts, so later passes scan a small table. Empty input falls back to
    the priors.
    """
    example_counts = materialize(
        examples.groupBy("votes", "slots").agg(count("*").alias("cases"))
    )
    vote_counts = materialize(
        example_counts.groupBy("votes").agg(F.sum("cases").alias("cases")).coalesce(1)
    )
    reliabilities = estimate_reliabilities(vote_counts, priors, em_steps, _CLASS_PRIOR)
    return WeakSupervisionModel(
        reliabilities,
        _train_classifier(example_counts, reliabilities, classifier_steps),
    )


def estimate_reliabilities(
    vote_counts: DataFrame,
    priors: Sequence[float],
    steps: int,
    prior_weight: float = 0.0,
) -> list[float]:
    """Estimate labeler reliabilities by expectation-maximisation (Dawid and Skene, 1979).

    `vote_counts` holds each `votes` pattern and its number of examples, `cases`. Each iteration infers the labels
    from the reliabilities (E-step), then re-estimates the reliabilities from those labels (M-step).
    """
    votes_df = vote_counts.select(
        "votes", "cases", posexplode("votes").alias("labeler", "vote")
    ).filter("vote != 0")
    reliabilities, (lower_bound, upper_bound) = list(priors), _RELIABILITY_RANGE
    for _ in range(steps):
        p_correct = _sigmoid(col("vote") * _log_odds(reliabilities))
        labeler_stats = (
            votes_df.groupBy("labeler")
            .agg(F.sum(col("cases") * p_correct), F.sum("cases"))
            .collect()
        )
        previous = list(reliabilities)
        for labeler, expected_correct, total in labeler_stats:
            pseudo_count = _PRIOR_VOTES + prior_weight * total
            accuracy = (expected_correct + pseudo_count * priors[labeler]) / (
                total + pseudo_count
            )
            reliabilities[labeler] = round(
                min(max(accuracy, lower_bound), upper_bound), 6
            )
        if math.dist(previous, reliabilities) < 1e-3:
            break
    return reliabilities


def _train_classifier(
    example_counts: DataFrame, reliabilities: Sequence[float], steps: int
) -> list[float]:
    """Train a logistic regression on the inferred labels, weighted by label confidence.

    The model is initialised to the weighted vote. Feature weights learned from high-confidence examples then
    resolve the ambiguous ones. Each update divides the gradient by a curvature bound to prevent overshooting.
    """
    log_odds = _log_odds(reliabilities)
    train_df = example_counts.select(
        _build_feature_indices(col("votes"), col("slots")).alias("features"),
        (log_odds > 0).cast("double").alias("label"),
        (col("cases") * F.abs(tanh(log_odds / 2))).alias("weight"),
    )
    initial_weights = [0.0] * NUM_HASH_BUCKETS + [
        vote * _logit(p) for p in reliabilities for vote in (-1, 1)
    ]
    weights = list(initial_weights)
    for _ in range(steps):
        gradients = train_df.select(
            "features",
            (
                col("weight")
                * (col("label") - _predict_probability(col("features"), weights))
            ).alias("slope"),
            (col("weight") * size("features") / 4).alias("curvature"),
        )
        sums = (
            gradients.withColumn("feature", explode("features"))
            .groupBy("feature")
            .sum("slope", "curvature")
        )
        for feature, gradient, curvature in sums.collect():
            step = (
                gradient - _REG_PARAM * (weights[feature] - initial_weights[feature])
            ) / (curvature + _REG_PARAM)
            weights[feature] = round(weights[feature] + step, 4)
    return weights


def _build_feature_indices(votes: Column, hashed_features: Column) -> Column:
    vote_indices = transform(
        votes, lambda v, i: when(v != 0, NUM_HASH_BUCKETS + 2 * i + (v > 0).cast("int"))
    )
    return array_union(hashed_features, array_compact(vote_indices))


def _predict_probability(features: Column, weights: Sequence[float]) -> Column:
    return _sigmoid(
        aggregate(
            features,
            lit(0.0),
            lambda acc, feature: acc + _array_literal(weights)[feature],
        )
    )


def _log_odds(reliabilities: Sequence[float]) -> Column:
    weighted = zip_with(
        "votes",
        _array_literal([*map(_logit, reliabilities)]),
        lambda vote, weight: vote * weight,
    )
    return aggregate(weighted, lit(0.0), lambda acc, x: acc + x)


def _array_literal(values: Sequence[float]) -> Column:
    """Build a single array literal. `F.lit` would create one expression per element."""
    return from_json(lit(json.dumps(values)), "array<double>")


def _logit(chance: float) -> float:
    return math.log(chance / (1 - chance))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
