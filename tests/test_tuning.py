import inspect
import json

import numpy as np
import pyarrow as pa
import pytest

from tapcast.domain import SCORING_FEATURES
from tapcast.sources.workspace import stage
from tests.compare import read_single_csv, to_pandas, written

DAY_KEYS = ["site_id", "obs_date"]


@pytest.mark.job("quick_search")
def test_validation_mse_matches_five_fold_cross_validation(run):
    for _, trials in run.rows.sort_values("trial_rank").groupby("site_id"):
        assert (
            trials.validation_mse.is_monotonic_increasing
            and trials.learner.nunique() == 3
        )
    trial = run.rows.query("site_id == 9002 and chain == 'ranked'").iloc[0]
    rows = written(run.folder / "candidate_rows").query(
        "site_id == 9002 and chain == 'ranked' and split == 'train'"
    )
    x = np.stack(rows.features)
    y = rows.demand.to_numpy()
    residuals = []
    for fold in range(5):
        is_train = rows.fold.to_numpy() != fold
        z = (x - x[is_train].mean(axis=0)) / x[is_train].std(axis=0)
        penalty = (
            json.loads(trial.settings)["weight_decay"]
            * is_train.sum()
            * np.eye(x.shape[1])
        )
        coefficients = np.linalg.solve(
            z[is_train].T @ z[is_train] + penalty, z[is_train].T @ y[is_train]
        )
        residuals.extend(
            y[~is_train] - y[is_train].mean() - z[~is_train] @ coefficients
        )
    assert trial.validation_mse == pytest.approx(np.square(residuals).mean())


@pytest.mark.job("quick_automl")
def test_only_training_export_includes_header_and_target(run):
    assert list(read_single_csv(run.folder / "train_rows/site_id=9002")) == [
        "demand",
        *SCORING_FEATURES,
    ]
    assert read_single_csv(
        run.folder / "held_out_rows/site_id=9002", header=None
    ).shape == (26, len(SCORING_FEATURES))
