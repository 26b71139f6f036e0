"""Tests for approximate and randomized profiling jobs. Exact profiles are tested against their SQL definitions."""

import numpy as np
import pyarrow as pa
import pytest

from tapcast.domain import NUMERIC_COLUMNS, PREDICTORS
from tests.compare import assert_same_rows, read_single_csv, run_sql


def assert_close_count(estimate: int, true_count: int) -> None:
    assert abs(estimate - true_count) <= 0.05 * true_count


@pytest.mark.job("scenario_profile_approx")
def test_approximate_scenario_profile_is_close_to_exact_statistics(run, awkward_data):
    scenarios = (
        run_sql(awkward_data, "SELECT DISTINCT * FROM scenario_days")
        .to_pandas()
        .groupby("scenario")
    )
    assert run.table.num_rows == 6 * len(scenarios)
    for row in run.rows.itertuples():
        column = scenarios.get_group(row.scenario)[row.measure]
        values = column.dropna()
        assert (row.n_values, row.n_missing) == (len(values), column.isna().sum())
        np.testing.assert_allclose(
            [row.mean, row.min, row.max], [values.mean(), values.min(), values.max()]
        )
        assert_close_count(row.n_distinct, values.nunique())
        for quantile, estimate in ((0.05, row.p05), (0.5, row.median), (0.95, row.p95)):
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


@pytest.mark.job("cardinality_report")
def test_cardinalities(run, awkward_data, run_of):
    bodies = run_sql(
        awkward_data, "SELECT object_key, body_text FROM bucket_objects"
    ).to_pandas()
    assert run.table.num_rows == run_of("column_roles").table.num_rows
    for row in run.rows.merge(bodies).itertuples():
        lines = [
            line + "," * row.column_no
            for line in row.body_text.splitlines()
            if line.strip()
        ][1:]
        cells = [line.split(",")[row.column_no - 1].strip() for line in lines]
        non_missing = [cell for cell in cells if cell.lower() not in ("", "nan")]
        assert (row.n_present, row.distinct_entries) == (
            len(non_missing),
            len(set(non_missing)),
        )
        assert_close_count(row.distinct_words, len(set(" ".join(non_missing).split())))


@pytest.mark.job("column_roles")
def test_problem_type_is_inferred_from_target_column(run):
    problem_types = (
        read_single_csv(*run.folder.glob("problem_types/run_date=*"))
        .set_index("object_key")
        .problem_type
    )
    actual = [
        problem_types[f"TrainingData/{name}.csv"]
        for name in ("a/b/Ford", "Côte 100%", "Header", "Notes")
    ]
    assert actual == ["regression", "binary_classification", "unknown", "unknown"]


@pytest.mark.job("row_sample")
def test_row_sample_returns_up_to_ten_distinct_source_rows_per_site(run, site_days):
    sizes = site_days.groupby("site_id").size()
    assert run.rows.groupby("site_id").obs_date.nunique().equals(sizes.clip(upper=10))
    expected = site_days.assign(n_site=site_days.site_id.map(sizes)).merge(
        run.rows[["site_id", "obs_date"]]
    )
    assert_same_rows(run.table, pa.Table.from_pandas(expected, run.table.schema))


@pytest.mark.job("prediction_power")
def test_prediction_power_identifies_informative_features(run, site_days):
    power = run.rows.pivot(index="site_id", columns="feature", values="power")
    assert ((power >= 0) & (power <= 1)).all(axis=None) and not power.loc[9001].any()
    assert power.loc[9002, "stat"] == power.loc[9004, "wvrain"] == 0
    assert set(
        run.rows.query("site_id in (9002, 9004) and power_rank == 1").feature
    ) == {"tmax"}
    correlations = (
        site_days[site_days.site_id.isin(power.index)]
        .groupby("site_id")[[*PREDICTORS, "demand"]]
        .corr()
    )
    mean_r2 = (
        np.square(correlations.demand.fillna(0)).unstack().mean()[list(PREDICTORS)]
    )
    assert (power.mean()[mean_r2.index] >= mean_r2 / 2 - 0.05).all()


@pytest.mark.job("anomalous_rows")
def test_days_with_extreme_values_rank_as_anomalous(run, site_days):
    columns = ["demand", *NUMERIC_COLUMNS]
    rows = run.rows.merge(site_days).sort_values(["score", "obs_date"])
    by_site = rows.groupby("site_id")
    assert len(rows) == len(
        site_days.dropna(subset=columns)
        .groupby("site_id")
        .filter(lambda days: len(days) >= 100)
    )
    assert (rows.anomaly_rank == by_site.cumcount() + 1).all() and (
        rows.is_anomaly == (rows.score < 0)
    ).all()
    assert rows.score.abs().max() <= 0.5
    is_extreme = (
        rows[columns] - by_site[columns].transform("mean")
    ).abs() > 5 * by_site[columns].transform("std") + 1e-9
    assert (rows.anomaly_rank <= by_site.score.transform("size") / 5)[
        is_extreme.any(axis=1)
    ].mean() >= 0.8


@pytest.mark.job("data_exploration_report")
def test_exploration_report_matches_individual_profiles(run, run_of):
    report = run.rows.set_index(
        ["section", "metric", "dataset", "subject"]
    ).value.sort_index()
    assert report.index.is_unique and run.rows.section.nunique() == 11
    for section, job, metric in (
        ("summary", "dataset_summary", "n_rows"),
        ("gaps", "missing_value_report", "invalid_pct"),
        ("target", "target_profile", "skew"),
        ("correlations", "correlation_matrix", "correlation"),
        ("feature_power", "prediction_power", "power"),
    ):
        np.testing.assert_allclose(
            np.sort(report[section, metric]),
            np.sort(run_of(job).rows[metric]),
            atol=1e-9,
        )
