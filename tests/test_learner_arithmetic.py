"""Numerical tests for individual model fits. These tests do not require Spark."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapcast.domain import LEARNERS
from tapcast.models.learners import Model, TrainingSet
from tapcast.models.trees import BoostingRegressor, ForestRegressor, Sample


def fit_learner(learner, x, y, rng, columns=None, settings=None):
    return TrainingSet(x, y).fit(learner, rng, columns, settings)


def make_synthetic_data(n_rows: int, seed: int = 0):
    """Return features and a target. Columns 0 and 1 are informative, 2 is noise, 3 is constant and 4 is all NaN."""
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.normal(size=(n_rows, 3)), np.full(n_rows, 0.1), np.full(n_rows, np.nan)]
    )
    return x, 200 + 10 * x[:, 0] + 8 * (x[:, 1] > 0) + rng.normal(size=n_rows)


def fit_reference_tree(x, y, depth, min_leaf):
    """Return the fitted values of a regression tree built by exhaustive split search."""
    splits = [
        x[:, column] <= value
        for column in range(x.shape[1])
        for value in np.unique(x[:, column])
    ]
    splits = [left for left in splits if min_leaf <= left.sum() <= len(y) - min_leaf]
    fitted = np.full(len(y), y.mean())
    if depth and splits:
        left = min(
            splits,
            key=lambda left: left.sum() * y[left].var()
            + (~left).sum() * y[~left].var(),
        )
        for mask in (left, ~left):
            fitted[mask] = fit_reference_tree(x[mask], y[mask], depth - 1, min_leaf)
    return fitted


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 10**6), st.integers(2, 150), st.integers(1, 4), st.integers(1, 6))
def test_trees_match_exhaustive_split_search(seed, n_rows, depth, min_leaf):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, [2, 5, 200], (n_rows, 3)).astype(np.float32)
    y = rng.normal(size=n_rows)
    boosted = BoostingRegressor(
        trees=1, max_depth=depth, rate=1.0, min_leaf=min_leaf
    ).fit(x, Sample.of(x), y, rng)
    np.testing.assert_allclose(
        boosted.predict(x), fit_reference_tree(x, y, depth, min_leaf), atol=1e-5
    )

    forest, _ = ForestRegressor(trees=1, max_depth=depth, min_leaf=min_leaf).fit(
        Sample.of(x), y, np.random.default_rng(seed)
    )
    in_bag = np.random.default_rng(seed).integers(n_rows, size=n_rows)
    np.testing.assert_allclose(
        forest.predict(x[in_bag]),
        fit_reference_tree(x[in_bag], y[in_bag], depth, min_leaf),
        atol=1e-5,
    )


@pytest.mark.parametrize("learner", LEARNERS)
def test_learner_fits_signal_reproducibly_and_round_trips_through_serialization(
    learner,
):
    (x, y), (x_test, y_test) = make_synthetic_data(600), make_synthetic_data(
        300, seed=1
    )
    model, refitted = (
        fit_learner(learner, x, y, np.random.default_rng(42))[0] for _ in range(2)
    )
    assert (
        np.abs(model.predict(x_test) - y_test).mean()
        < 0.3 * np.abs(y_test - y.mean()).mean()
    )
    np.testing.assert_array_equal(
        Model.from_row(refitted.to_row()[0]).predict(x_test), model.predict(x_test)
    )
    assert np.isfinite(model.predict(np.full((2, 5), np.nan))).all()
    assert model.predict(x_test[:0]).shape == (0,)


@pytest.mark.parametrize("learner", LEARNERS)
def test_learner_predicts_mean_without_signal(learner):
    x, y = make_synthetic_data(100)
    for columns, target in ((None, np.full(100, 200.1)), ([3, 4], y)):
        model, importance = fit_learner(
            learner, x, target, np.random.default_rng(42), columns
        )
        np.testing.assert_allclose(model.predict(x), target.mean())
        assert not importance.any()


@pytest.mark.parametrize("learner", LEARNERS)
def test_shared_training_set_matches_independent_fits_on_column_subsets(learner):
    x, y = make_synthetic_data(120)
    training_set = TrainingSet(x, y)
    for columns in ([1], [0, 2, 3], [0, 1, 2, 4]):
        model, _ = training_set.fit(learner, np.random.default_rng(42), columns)
        independent_model, _ = fit_learner(
            learner, x[:, columns], y, np.random.default_rng(42)
        )
        np.testing.assert_allclose(
            model.predict(x), independent_model.predict(x[:, columns])
        )


def test_linear_learner_matches_least_squares_and_is_stable_with_collinearity_tolerance():
    x, y = make_synthetic_data(600)
    x[:, 2] = x[:, 0]
    x[0, 2] += 1e-3
    ols, regularized = (
        fit_learner("linear", x, y, None, settings=params)[0]
        for params in ({}, {"collinearity": 1e-3})
    )
    design = np.column_stack([x[:, :3], np.ones(600)])
    np.testing.assert_allclose(ols.predict(x), design @ np.linalg.lstsq(design, y)[0])
    x[:, 2] += 1
    assert (
        np.abs(regularized.predict(x) - y).max() < 20 < np.abs(ols.predict(x) - y).max()
    )


def test_feature_importance_reflects_signal_strength():
    _, importance = fit_learner(
        "forest", *make_synthetic_data(600), np.random.default_rng(42)
    )
    assert (
        importance[0]
        > importance[1]
        > 10 * importance[2]
        > 0
        == importance[3]
        == importance[4]
    )
    # Fully grown trees explain all the variance of their samples, which is 1 per row.
    assert importance.sum() == pytest.approx(100 * 600, rel=0.05)


@pytest.mark.parametrize("learner", sorted(set(LEARNERS) - {"linear", "neural"}))
def test_trees_predict_peak_on_hottest_two_percent_of_days(learner):
    x = np.random.default_rng(0).normal(size=(1000, 3))
    y = np.where(x[:, 0] > np.quantile(x[:, 0], 0.98), 300.0, 200.0)
    predictions = fit_learner(learner, x, y, np.random.default_rng(42))[0].predict(x)
    assert predictions[y == 300].mean() > 295 and predictions[y == 200].mean() < 200.5


def test_forests_grow_fully_unless_limited_by_max_depth_or_min_leaf():
    x, y = make_synthetic_data(300)

    def fit_predict(**settings) -> np.ndarray:
        return fit_learner(
            "extra_trees", x, y, np.random.default_rng(42), settings=settings
        )[0].predict(x)

    np.testing.assert_allclose(fit_predict(), y, atol=1e-4)
    assert len(set(fit_predict(trees=1, max_depth=2))) <= 4
    assert (
        np.unique(fit_predict(trees=1, min_leaf=20), return_counts=True)[1].min() >= 20
    )


def test_boosting_splits_nearly_equal_targets():
    x = np.array([[0], [1]], np.float32)
    y = np.array([-1e-5, 1e-5])
    model = BoostingRegressor(trees=1, max_depth=1, rate=1.0).fit(
        x, Sample.of(x), y, np.random.default_rng(0)
    )
    np.testing.assert_allclose(model.predict(x), y, 1e-6)
