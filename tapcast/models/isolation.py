"""Isolation forests (Liu, Ting and Zhou, 2008): rows isolated by few random splits are anomalies."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapcast.domain import SEED
from tapcast.models.trees import LEAF, Trees


def compute_anomaly_scores(
    daily_df: DataFrame,
    columns: Sequence[str],
    n_trees: int = 100,
    max_samples: int = 256,
    seed: int = SEED,
) -> DataFrame:
    """Score daily rows with one isolation forest per site. `columns` must have no missing values.

    Scores range from -0.5 to 0.5, and negative scores indicate anomalies.
    """

    def compute_path_lengths(site_rows: pa.Table) -> pa.Table:
        site_rows = site_rows.sort_by("obs_date")
        x = np.column_stack([site_rows[name] for name in columns]).astype(np.float32)
        sample_size = min(max_samples, len(x))
        forest = _build_isolation_trees(
            x, n_trees, sample_size, np.random.default_rng(seed)
        )
        normalized_lengths = forest.predict(x) / (
            n_trees * _average_path_length(sample_size)
        )
        return site_rows.select(["site_id", "obs_date"]).append_column(
            "path", [normalized_lengths]
        )

    site_groups = daily_df.select("site_id", "obs_date", *columns).groupBy("site_id")
    path_lengths = site_groups.applyInArrow(
        compute_path_lengths, "site_id bigint, obs_date date, path double"
    )
    return path_lengths.select(
        "site_id", "obs_date", (0.5 - F.pow(2.0, -col("path"))).alias("score")
    )


def _average_path_length(n: np.ndarray | int) -> np.ndarray:
    """Return the expected depth at which random splits isolate one of `n` rows."""
    return np.where(
        n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma - (n - 1) / n), n - 1
    )


def _build_isolation_trees(
    x: np.ndarray, n_trees: int, sample_size: int, rng: np.random.Generator
) -> Trees:
    rows = np.concatenate(
        [rng.choice(len(x), sample_size, replace=False) for _ in range(n_trees)]
    )
    node = np.arange(n_trees).repeat(sample_size)
    max_depth = int(np.ceil(np.log2(sample_size)))
    features, values = [], []
    while len(rows):
        counts, depth = np.bincount(node), len(features)
        if depth == max_depth:
            features.append(np.full(len(counts), LEAF))
            values.append(depth + _average_path_length(counts))
            break
        feature, low, high = _select_split_features(
            x, rows, node, counts, rng.random((len(counts), x.shape[1]))
        )
        threshold = np.minimum(
            rng.uniform(low, high).astype(np.float32), np.nextafter(high, low)
        )
        can_split = low < high
        features.append(np.where(can_split, feature, LEAF))
        values.append(
            np.where(can_split, threshold, depth + _average_path_length(counts))
        )

        if not can_split.all():
            active_idx = np.flatnonzero(can_split.take(node))
            rows = rows.take(active_idx)
            node = node.take(active_idx)
        is_right = x.take(rows * x.shape[1] + feature.take(node)) > threshold.take(node)
        node = (2 * can_split.cumsum() - 2).take(node) + is_right
    return Trees(np.concatenate(features), np.concatenate(values).astype(np.float32))


def _select_split_features(
    x: np.ndarray,
    rows: np.ndarray,
    node: np.ndarray,
    counts: np.ndarray,
    priorities: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node, return the non-constant feature with the highest random priority, and its min and max.

    The top-priority feature is rarely constant, so other features are evaluated only for the nodes where it is.
    """
    feature = priorities.argmax(axis=1)
    pending = np.arange(len(counts))
    low, high = np.empty((2, len(counts)), x.dtype)
    while True:
        feature_values = x.take(rows * x.shape[1] + feature.take(node))
        low[pending], high[pending] = np.inf, -np.inf
        np.minimum.at(low, node, feature_values)
        np.maximum.at(high, node, feature_values)
        pending = pending[(low[pending] == high[pending]) & (counts[pending] > 1)]
        priorities[pending, feature[pending]] = 0
        pending = pending[priorities[pending].any(axis=1)]
        if not len(pending):
            return feature, low, high
        feature[pending] = priorities[pending].argmax(axis=1)
        active_idx = np.flatnonzero(
            np.bincount(pending, minlength=len(counts)).astype(bool).take(node)
        )
        rows = rows.take(active_idx)
        node = node.take(active_idx)
