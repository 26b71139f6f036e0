import pytest
from pyspark.sql.functions import col

from tapcast.jobs import discover_jobs
from tapcast.operators.splits import with_split
from tests import samples
from tests.compare import assert_same_rows, parametrize_jobs


@pytest.mark.job("stratified_split")
def test_each_restriction_level_is_split_70_30_independent_of_date(run, site_days):
    assert run.table.num_rows == len(site_days)
    for _, stratum in run.rows.sort_values("obs_date").groupby(["site_id", "stratum"]):
        is_train = (stratum.split == "train").to_numpy()
        assert (stratum.n_stratum == len(stratum)).all() and is_train.sum() == 7 * len(
            stratum
        ) // 10
        assert len(stratum) < 500 or 0.6 < is_train[: len(is_train) // 2].mean() < 0.8


@pytest.mark.job("kfold_assignment")
def test_folds_are_balanced_and_independent_of_date(run, site_days):
    assert run.table.num_rows == site_days.demand.count()
    for _, days in run.rows.sort_values("obs_date").groupby("site_id"):
        assert [(days.fold == fold).sum() for fold in range(5)] == [
            len(days[fold::5]) for fold in range(5)
        ]
        assert len(days) < 500 or 0.1 < (days.fold.diff() == 0).mean() < 0.3


@parametrize_jobs("stratified_split", "kfold_assignment", "row_sample")
def test_sampling_is_independent_of_row_order_duplicates_and_other_sites(
    name, run, spark, tmp_path
):
    days = samples.history(9004, 110, wvrain=None)
    single_site_df = discover_jobs()[name](
        spark, samples.write_tables(tmp_path, training_days=days[::-1] + days[:30])
    )
    assert_same_rows(
        single_site_df, run.table.filter(run.rows.site_id.to_numpy() == 9004)
    )


@pytest.mark.parametrize(("method", "n_train"), [("time", 62), ("stratified", 63)])
def test_train_split_size_for_ninety_rows(spark, method, n_train):
    days_df = spark.createDataFrame(
        samples.table("training_days", samples.history(1, 90, restriction_level=None))
    )
    assert (
        with_split(days_df, method).filter(col("split") == "train").count() == n_train
    )
