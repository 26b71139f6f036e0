import numpy as np
import pandas as pd
import pytest

from tapcast.domain import SCORING_FEATURES, SITE_COLUMNS
from tests.compare import run_sql, to_pandas, written


@pytest.fixture(scope="module")
def sites(awkward_data):
    return run_sql(awkward_data, "SELECT site_id, area_id, slot FROM sites").to_pandas()


def unpivot_site_columns(wide_df: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
    long_df = wide_df.melt(
        [name for name in wide_df if name not in SITE_COLUMNS], value_name="prediction"
    ).dropna()
    return long_df.assign(slot=long_df.variable.map(SITE_COLUMNS.index) + 1).merge(
        sites
    )


def assert_scored_by(
    models_dir, actual: pd.DataFrame, features_df: pd.DataFrame, keys: list[str]
) -> None:
    """Assert that `actual` holds the saved models' predictions for exactly the feature rows whose site has a model."""
    joined_df = features_df.merge(written(models_dir)).sort_values(keys)
    assert all(
        tuple(feature_names) == SCORING_FEATURES for feature_names in joined_df.features
    )
    terms = (
        joined_df[list(SCORING_FEATURES)].to_numpy(float) - np.stack(joined_df.centres)
    ) * np.stack(joined_df.coefficients)
    expected = joined_df.mean_demand + np.nansum(terms, axis=1)
    actual = actual.sort_values(keys)
    assert actual[keys].values.tolist() == joined_df[keys].values.tolist()
    np.testing.assert_allclose(actual.prediction, expected, 1e-10)


@pytest.mark.job("upload_forecast_stream")
def test_forecast_stream_matches_batch_scoring(run, run_of, sites):
    actual = unpivot_site_columns(run.rows, sites)
    features_df = run_of("upload_feature_stream").rows
    assert_scored_by(
        run.folder / "ridge_models",
        actual,
        features_df,
        ["upload_id", "site_id", "date"],
    )
