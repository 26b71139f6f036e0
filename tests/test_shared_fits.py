"""Tests that batched model fits match independent fits. All data is synthetic."""

import numpy as np
import pytest

from tapcast.models import fitting, trees
from tapcast.models.learners import TrainingSet
from tapcast.models.trees import BoostingRegressor, Sample
from tapcast.sources.workspace import stage
from tests import samples
from tests.compare import to_pandas


@pytest.mark.parametrize(
    "settings",
    [{}, {"row_share": 0.8}, {"row_share": 0.7, "feature_share": 0.5, "min_leaf": 3}],
)
def test_batched_boosting_shares_grow_calls_and_matches_independent_fits(
    monkeypatch, settings
):
    def make_dataset(n_rows: int):
        rng = np.random.default_rng(n_rows)
        x = rng.integers(0, [2, 5, 50, 200], (n_rows, 4)).astype(np.float32)
        return trees.BoostingDataset(x, Sample.of(x), rng.normal(size=n_rows), rng)

    regressor = BoostingRegressor(trees=10, max_depth=6, rate=0.3, **settings)
    row_counts = (90, 1, 150, 4, 37)
    independent_models = {
        n_rows: regressor.fit(*make_dataset(n_rows)) for n_rows in row_counts
    }
    calls, original_grow = [], trees.grow
    monkeypatch.setattr(
        trees,
        "grow",
        lambda *args, **kwargs: calls.append(1) or original_grow(*args, **kwargs),
    )
    batched_models = regressor.fit_each(
        {n_rows: make_dataset(n_rows) for n_rows in row_counts}
    )
    assert len(calls) == 10
    np.testing.assert_equal(batched_models, independent_models)


def test_small_sites_share_a_bucket_but_fit_separate_models(spark):
    history = [
        *samples.history(1, 100),
        *samples.history(2, 60, demand=7.0),
        *samples.history(3, 80),
    ]
    days_df = spark.createDataFrame(
        samples.table("training_days", history + samples.history(4, 70, sun=None))
    )
    days_df = days_df.selectExpr(
        "*", "if(day(obs_date) > 20, 'test', 'train') AS split"
    )
    samples_df = stage(
        fitting.build_samples(days_df, ["tmax", "sun", "stat"], with_gaps=())
    )
    plan_df = fitting.expand_by_learner(
        samples_df.select("site_id").distinct(), ["symmetric_boosting"]
    )
    assignments = to_pandas(fitting._assign_buckets(plan_df, samples_df, ["site_id"]))
    assert len(assignments) == 4 and assignments["_lane"].nunique() == 1

    actual = to_pandas(
        fitting.explode_holdout_predictions(
            fitting.fit_models(samples_df, plan_df), ["site_id"]
        )
    ).sort_values("obs_date")
    for site_id, site_rows in (
        to_pandas(samples_df).sort_values("obs_date").groupby("site_id")
    ):
        train, test = (
            site_rows[site_rows.split == split] for split in ("train", "test")
        )
        training_set = TrainingSet(np.stack(train.features), train.demand.to_numpy())
        model, _ = training_set.fit(
            "symmetric_boosting", np.random.default_rng([42, 0, 0])
        )
        expected = model.predict(np.stack(test.features))
        np.testing.assert_array_equal(
            actual[actual.site_id == site_id].prediction, expected
        )
