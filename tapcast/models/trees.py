"""Regression trees with exact split finding. Forests and gradient boosting share the same tree builder."""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import count, pairwise, zip_longest
from typing import NamedTuple

import numpy as np

# A split that reduces the squared error by less than this is only fitting rounding error.
_GAIN_EPSILON = 1e-18

LEAF = -1
_CELLS_PER_PASS = 100_000
_CELLS_PER_BATCH = 80_000
_TRAVERSALS_PER_PASS = 15_000
_SIDES = np.array([1, 2], np.int8)


class Trees(NamedTuple):
    """A tree ensemble stored in breadth-first order, with sibling nodes adjacent.

    `value` is the threshold of a split node, or a leaf's contribution to the prediction.
    """

    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def joined(cls, *tree_levels: Sequence["Trees"]) -> "Trees":
        """Merge the levels returned by several `grow` calls into one ensemble."""
        levels = [
            level
            for levels_at_depth in zip_longest(*tree_levels)
            for level in levels_at_depth
            if level
        ]
        return cls(*map(np.concatenate, zip(*levels)))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values across all trees."""
        traverse = self.walker()
        roots = np.arange(self._level_ends()[0])[None, :]
        predictions = np.zeros(len(x))
        step = 1 + _TRAVERSALS_PER_PASS // roots.size
        for start in range(0, len(x), step):
            predictions[start : start + step] = traverse(
                x[start : start + step], roots
            ).sum(axis=1, dtype=float)
        return predictions

    def walker(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a traversal function that maps rows, and the root indices for each row, to leaf values."""
        is_split = self.feature != LEAF
        ends = self._level_ends()
        left_child = np.where(
            is_split, ends[0] - 2 + 2 * is_split.cumsum(), np.arange(len(is_split))
        )
        feature = self.feature.astype(int)
        threshold = np.where(is_split, self.value, np.inf)

        def traverse(x: np.ndarray, node: np.ndarray) -> np.ndarray:
            row_start = np.arange(len(x))[:, None] * x.shape[1]
            for _ in ends[1:]:
                feature_value = x.take(
                    feature.take(node, mode="wrap") + row_start, mode="wrap"
                )
                node = left_child.take(node, mode="wrap") + (
                    feature_value > threshold.take(node, mode="wrap")
                )
            return self.value.take(node)

        return traverse

    def roots(self) -> np.ndarray:
        """Return the index of each node's root."""
        ends = self._level_ends()
        levels = [np.arange(ends[0])]
        for start, end in pairwise([0, *ends[:-1]]):
            levels.append(levels[-1][self.feature[start:end] != LEAF].repeat(2))
        return np.concatenate(levels)

    def _level_ends(self) -> list[int]:
        is_split = self.feature != LEAF
        ends = [0, len(is_split) - 2 * np.count_nonzero(is_split)]
        while ends[-1] < len(is_split):
            ends.append(ends[-1] + 2 * np.count_nonzero(is_split[ends[-2] : ends[-1]]))
        return ends[1:]


class Sample(NamedTuple):
    """Presorted training data: each feature's `values` in ascending order, with their row indices in `rows`."""

    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> "Sample":
        """Presort all rows of `x` by each feature, so they never need sorting again."""
        columns = np.ascontiguousarray(x.T)
        return cls(columns.argsort(kind="stable"), np.sort(columns))

    @classmethod
    def stacked(cls, samples: Sequence["Sample"], offsets: Sequence[int]) -> "Sample":
        """Concatenate samples, shifting each one's row indices by its entry in `offsets`."""
        rows = np.concatenate(
            [sample.rows + offset for sample, offset in zip(samples, offsets)], 1
        )
        return cls(rows, np.concatenate([sample.values for sample in samples], 1))

    def only(self, features: np.ndarray) -> "Sample":
        """Select a subset of the features, keeping all rows."""
        return Sample(self.rows[features], self.values[features])

    def among(self, row_mask: np.ndarray) -> "Sample":
        """Filter the rows by a boolean mask, keeping all features."""
        indices = np.flatnonzero(row_mask.take(self.rows, mode="wrap")).reshape(
            len(self.rows), -1
        )
        return Sample(
            self.rows.take(indices, mode="wrap"), self.values.take(indices, mode="wrap")
        )

    def drawn(self, counts: np.ndarray) -> "Sample":
        """Resample by repeating each row the number of times given in `counts`."""
        indices = (
            np.arange(self.rows.size)
            .repeat(counts.take(self.rows).ravel())
            .reshape(len(self.rows), -1)
        )
        return Sample(self.rows.take(indices), self.values.take(indices))


def grow(
    samples: Sample,
    sizes: np.ndarray,
    target: np.ndarray,
    rate: float,
    max_depth: int | None,
    min_leaf: float,
    min_gain: float = _GAIN_EPSILON,
    l1: float = 0.0,
    l2: float = 0.0,
    cut_rng: np.random.Generator | None = None,
    fitted: np.ndarray | None = None,
    apart: bool = False,
) -> tuple[list[Trees], np.ndarray]:
    """Grow one tree per stacked sample. Return the tree levels and each feature's reduction in squared error.

    A leaf predicts `rate` times its mean target, regularised by the `l1` and `l2` penalties.
    A node can split between any two distinct values or, if `cut_rng` is given, at one random threshold per feature.
    Each feature's rows are grouped by node and sorted by value, so one cumulative sum scores all splits of a level.
    If `apart` is set, each sample gets its own cumulative sum, so even its rounding is independent of the others.
    If given, `fitted` is filled in place with each tree's in-sample predictions.
    """
    (rows, values), node_ids = samples, np.arange(len(sizes))
    tree_ids, bounds = (
        (node_ids, [0, *sizes.cumsum().tolist()])
        if apart
        else (None, [0, rows.shape[1]])
    )
    centred = np.empty(len(target))
    sides = np.empty(len(target), np.int8)
    all_positions = np.arange(rows.shape[1])
    counts = np.arange(1.0, rows.shape[1] + 1)
    levels, feature_gains = [], np.zeros(len(rows))
    for depth in count():
        ends = sizes.cumsum()
        active_rows = rows[0]
        positions = all_positions[: rows.shape[1]]
        starts = ends - sizes
        active_targets = target.take(active_rows)
        sums = np.add.reduceat(active_targets, starts)
        level = Trees(
            np.full(len(sizes), LEAF, np.int16), np.empty(len(sizes), np.float32)
        )
        level.value[node_ids] = leaf_values = (
            rate * (sums - sums.clip(-l1, l1) if l1 else sums) / (sizes + l2)
        )
        levels.append(level)
        if fitted is not None:
            fitted[active_rows] = leaf_values.astype(np.float32).repeat(sizes)
        if depth == max_depth:
            break

        centred[active_rows] = active_targets - (sums / sizes).repeat(sizes)
        abs_sums = _abs_segmented_cumsum(centred, rows, bounds)
        split_keys, last_pos = values, ends - 1
        if cut_rng:
            low = values.take(starts, axis=1)
            high = values.take(last_pos, axis=1)
            split_keys = values > (
                low + cut_rng.random(low.shape, np.float32) * (high - low)
            ).repeat(sizes, axis=1)
        flat_sums = abs_sums.ravel()[:-1]
        split_keys = split_keys.ravel()
        flat_sums *= split_keys[1:] != split_keys[:-1]
        n_left = counts[: len(positions)] - starts.repeat(sizes)
        n_total = sizes.astype(float).repeat(sizes)
        n_right = n_total - n_left
        gain = np.square(np.maximum.reduce(abs_sums))
        gain[np.minimum(n_left, n_right) < min_leaf if min_leaf > 1 else last_pos] = 0
        gain /= np.maximum(n_left * n_right / n_total, 0.5) + l2
        best_gain = np.maximum.reduceat(gain, starts)
        split_pos = np.maximum.reduceat(
            positions * (gain == best_gain.repeat(sizes)), starts
        )
        feature = abs_sums.take(split_pos, axis=1).argmax(axis=0)
        is_split = best_gain > min_gain
        parents = node_ids[is_split]
        offset = feature * len(positions)
        if not len(parents):
            break

        flat_index = (offset + split_pos)[is_split]
        lower = values.take(flat_index)
        upper = values.take(flat_index + 1)
        midpoint = (lower + upper) / 2
        level.feature[parents], level.value[parents] = feature[is_split], np.where(
            midpoint < upper, midpoint, lower
        )
        feature_gains += np.bincount(feature, best_gain * is_split, len(feature_gains))

        # A stable partition puts all left children before all right children, so every node stays sorted.
        child_sizes = np.array([split_pos + 1 - starts, last_pos - split_pos])
        sides[rows.take(offset.repeat(sizes) + positions)] = (
            is_split[:, None] * _SIDES
        ).repeat(child_sizes.T.ravel())
        row_sides = sides.take(
            rows[:1] if depth + 1 == max_depth else rows, mode="wrap"
        )
        indices = [
            (row_sides.ravel() == side).nonzero()[0].reshape(len(row_sides), -1)
            for side in (1, 2)
        ]
        id_ends = 2 * (level.feature != LEAF).cumsum().take(parents)
        child_sizes = child_sizes.compress(is_split, axis=1)
        sizes = child_sizes.ravel()
        node_ids = np.concatenate([id_ends - 2, id_ends - 1])
        if apart:
            tree_ids = tree_ids[is_split]
            tree_ends = child_sizes.cumsum(axis=1)[
                :, np.append(tree_ids[1:] != tree_ids[:-1], True)
            ].T.tolist()
            indices = [
                part[:, a:b]
                for span in pairwise([(0, 0), *tree_ends])
                for part, a, b in zip(indices, *span)
            ]
            tree_ids = np.concatenate([tree_ids, tree_ids])
            bounds = [0, *map(sum, tree_ends)]
            node_order = tree_ids.argsort(kind="stable")
            tree_ids = tree_ids[node_order]
            sizes = sizes[node_order]
            node_ids = node_ids[node_order]
        row_order = np.concatenate(indices, 1)
        rows = rows.take(row_order, mode="wrap")
        values = values.take(row_order, mode="wrap")
    return levels, feature_gains


def _abs_segmented_cumsum(
    centred: np.ndarray, rows: np.ndarray, bounds: Sequence[int]
) -> np.ndarray:
    """Return the absolute cumulative sums of `centred` in each feature's sort order, restarting at each bound."""
    terms = centred.take(rows, mode="wrap")
    cumsums = np.empty(rows.shape)
    for start, end in pairwise(bounds):
        np.add.accumulate(terms[:, start:end], 1, out=cumsums[:, start:end])
    return np.abs(cumsums, out=cumsums)


class ForestRegressor(NamedTuple):
    """Averages trees fitted on bootstrap samples or, if `extra_random`, on all rows with random split thresholds."""

    trees: int = 100
    max_depth: int | None = None
    min_leaf: int = 1
    extra_random: bool = False

    def fit(
        self, data: Sample, y: np.ndarray, rng: np.random.Generator
    ) -> tuple[Trees, np.ndarray]:
        """Fit the forest. Return the trees and each feature's total reduction in squared error."""
        tree_levels, total_gains = [], 0
        batch_size = 1 + _CELLS_PER_PASS // data.rows.size
        cut_rng = rng if self.extra_random else None
        for start in range(0, self.trees, batch_size):
            draws = rng.integers(
                len(y), size=(min(batch_size, self.trees - start), len(y))
            )
            samples = [
                (
                    data
                    if self.extra_random
                    else data.drawn(np.bincount(draw, None, len(y)))
                )
                for draw in draws
            ]
            sizes = np.full(len(draws), len(y))
            target = np.tile(y, len(draws))
            batch = Sample.stacked(samples, sizes.cumsum() - sizes)
            levels, gains = grow(
                batch,
                sizes,
                target,
                1 / self.trees,
                self.max_depth,
                self.min_leaf,
                cut_rng=cut_rng,
            )
            tree_levels.append(levels)
            total_gains += gains
        return Trees.joined(*tree_levels), total_gains


class BoostingDataset(NamedTuple):
    """Training data for one boosted model. `whole` is `x` presorted, and the target `y` is centred."""

    x: np.ndarray
    whole: Sample
    y: np.ndarray
    rng: np.random.Generator


class BoostingRegressor(NamedTuple):
    """Gradient-boosted trees. Each fits the residuals on a random subsample set by `row_share` and `feature_share`."""

    trees: int
    max_depth: int
    rate: float
    min_leaf: float = 1
    min_gain: float = _GAIN_EPSILON
    l1: float = 0.0
    l2: float = 0.0
    row_share: float = 1.0
    feature_share: float = 1.0

    def fit(
        self, x: np.ndarray, presorted: Sample, y: np.ndarray, rng: np.random.Generator
    ) -> Trees:
        """Fit the trees to a centred target. `presorted` holds all of `x`, sorted by each feature."""
        return self._fit_in_step([BoostingDataset(x, presorted, y, rng)])[0]

    def fit_each(self, datasets: Mapping[int, BoostingDataset]) -> dict[int, Trees]:
        """Return the result of `fit` for each dataset, keyed by dataset ID.

        NumPy call overhead dominates on small datasets, so those with equal feature counts are trained in batches.
        """
        batches = defaultdict(list)
        cell_counts = Counter()
        models = {}
        for dataset_id, (x, *_) in datasets.items():
            batches[x.shape[1], cell_counts[x.shape[1]] // _CELLS_PER_BATCH].append(
                dataset_id
            )
            cell_counts[x.shape[1]] += x.size
        for dataset_ids in batches.values():
            models.update(
                zip(
                    dataset_ids,
                    self._fit_in_step(
                        [datasets[dataset_id] for dataset_id in dataset_ids]
                    ),
                )
            )
        return models

    def _fit_in_step(self, datasets: Sequence[BoostingDataset]) -> list[Trees]:
        xs, presorted, ys, rngs = zip(*datasets)
        x = np.concatenate(xs)
        residual = np.concatenate(ys)
        sizes = np.array([len(y) for y in ys])
        offsets = sizes.cumsum() - sizes
        dataset_ids = np.arange(len(ys)).repeat(sizes)
        n_features = x.shape[1]
        full_sample = Sample.stacked(presorted, offsets)
        fitted = np.empty(len(x), np.float32)
        apart = len(ys) > 1
        tree_params = (self.max_depth, self.min_leaf, self.min_gain, self.l1, self.l2)
        tree_levels = []
        col_maps = []
        for _ in range(self.trees):
            feature_mask = (
                np.array([rng.permutation(n_features) for rng in rngs])
                < self.feature_share * n_features
            )
            sample = full_sample
            cols = feature_mask.nonzero()[1].reshape(len(ys), -1)
            if self.feature_share < 1:
                sample = Sample.stacked(
                    list(map(Sample.only, presorted, cols)), offsets
                )
            if self.row_share < 1:
                row_masks = [
                    rng.permutation(len(y)) < self.row_share * len(y)
                    for y, rng in zip(ys, rngs)
                ]
                in_bag = np.concatenate(row_masks)
                sample = sample.among(in_bag)
                sizes = np.add.reduceat(in_bag, offsets)
            levels, _ = grow(
                sample,
                sizes,
                residual,
                self.rate,
                *tree_params,
                fitted=fitted,
                apart=apart,
            )
            if self.row_share < 1:
                new_trees = Trees.joined(levels)
                oob_rows = np.flatnonzero(~in_bag)
                x_oob = x.take(oob_rows, axis=0)
                root_ids = dataset_ids.take(oob_rows)
                if self.feature_share < 1:
                    x_oob = np.take_along_axis(x_oob, cols[root_ids], 1)
                fitted[oob_rows] = (
                    new_trees.walker()(x_oob, root_ids[:, None])[:, 0]
                    if apart
                    else new_trees.predict(x_oob)
                )
            tree_levels.append(levels)
            col_maps.append(cols)
            residual -= fitted
        trees = Trees.joined(*tree_levels)
        roots = trees.roots()
        feature = np.where(
            trees.feature == LEAF, LEAF, np.concatenate(col_maps)[roots, trees.feature]
        ).astype(np.int16)
        return [
            Trees(feature[mask], trees.value[mask])
            for mask in np.arange(len(ys))[:, None] == roots % len(ys)
        ]
