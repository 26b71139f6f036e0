import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count

from tapcast.domain import NUMERIC_COLUMNS, PREDICTORS
from tapcast.functions.stats import error_metrics
from tapcast.models import fitting
from tapcast.models.learners import FitOptions, TrainingSet
from tapcast.operators.splits import with_split
from tapcast.sources.workspace import stage
from tests import samples
from tests.compare import to_pandas

DAY_KEYS = ["site_id", "obs_date"]


@pytest.mark.job("pca_projection")
def test_pca_projection_matches_numpy_svd(run, site_days):
    complete = (
        site_days.dropna(subset=NUMERIC_COLUMNS)
        .groupby("site_id")
        .filter(lambda days: len(days) >= 100)
    )
    assert run.table.num_rows == len(complete)
    for _, rows in complete.merge(run.rows).groupby("site_id"):
        x = rows[list(NUMERIC_COLUMNS)].to_numpy()
        x_train = x[: 4 * len(x) // 5]
        z = (x - x_train.mean(axis=0)) / np.where(
            np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), np.inf
        )
        _, singular_values, components = np.linalg.svd(
            z[: len(x_train)], full_matrices=False
        )
        components = [
            component * np.sign(max(component, key=abs)) for component in components[:3]
        ]
        np.testing.assert_allclose(
            rows[["pc1", "pc2", "pc3"]], z @ np.transpose(components), atol=1e-9
        )
        np.testing.assert_allclose(
            rows.explained_share,
            np.square(singular_values[:3]).sum() / np.square(singular_values).sum(),
        )


def test_forest_is_weighted_mean_of_subforests(spark):
    days_df = with_split(
        spark.createDataFrame(samples.table("training_days", samples.history(1, 120))),
        "time",
    )
    samples_df = stage(fitting.build_samples(days_df, PREDICTORS, with_gaps=()))
    plan_df = fitting.expand_by_learner(
        samples_df.select("site_id").distinct(), ["forest"]
    )
    fit = fitting.fit_models(
        samples_df,
        plan_df,
        keep_models=True,
        options=FitOptions(7, max_depth=3, forest_trees=60),
    ).first()

    test, train = (
        group
        for _, group in to_pandas(samples_df).sort_values("obs_date").groupby("split")
    )
    predictions = total_gains = 0
    for subforest_index, n_trees in enumerate([25, 25, 10]):
        rng = np.random.default_rng([7, 0, subforest_index])
        settings = {"trees": n_trees, "max_depth": 3}
        model, gains = TrainingSet(np.stack(train.features), train.demand.values).fit(
            "forest", rng, settings=settings
        )
        predictions = predictions + n_trees / 60 * model.predict(
            np.stack(test.features)
        )
        total_gains = total_gains + gains
        assert fit.model[subforest_index].fitted.feature == model.core.feature.tolist()
    np.testing.assert_allclose([row.prediction for row in fit.unseen], predictions)
    np.testing.assert_allclose(fit.importance, total_gains / total_gains.sum())


def test_holdout_metrics_match_metrics_computed_from_predictions(spark):
    days_df = with_split(
        spark.createDataFrame(samples.table("training_days", samples.history(1, 120))),
        "time",
    )
    samples_df = stage(fitting.build_samples(days_df, PREDICTORS, with_gaps=()))
    options = FitOptions(forest_trees=60)
    plan_df = fitting.expand_by_learner(
        samples_df.select("site_id").distinct(), ["forest", "linear"]
    )
    predictions_df = fitting.explode_holdout_predictions(
        fitting.fit_models(samples_df, plan_df, options=options), ["learner"]
    )
    expected = predictions_df.groupBy("learner").agg(
        count("*").alias("n_test"), *error_metrics("demand")
    )
    actual, expected = (
        metrics_df.orderBy("learner").select("n_test", "rmse", "mae", "r2").collect()
        for metrics_df in (
            fitting.compute_holdout_metrics(samples_df, plan_df, options),
            expected,
        )
    )
    assert len(actual) == 2
    np.testing.assert_allclose(actual, expected)
