"""Tests for how model fits are distributed across Spark tasks. All data is synthetic."""

from unittest.mock import patch

import numpy as np
import pytest

from tapcast.models import fitting
from tapcast.sources.workspace import stage
from tests.compare import to_pandas


@pytest.fixture(scope="module")
def days(spark):
    """Return 23 training samples for one site, so that its five folds differ in size."""
    key_exprs = (
        "1L AS site_id",
        "'encoded' AS chain",
        "date_add(date'2020-01-01', int(id)) AS obs_date",
    )
    value_exprs = ("double(id * id) AS demand", "array(double(id)) AS features")
    return stage(
        spark.range(23).selectExpr(
            *key_exprs, *value_exprs, "'train' AS split", "int(id % 5) AS fold"
        )
    )


def test_task_count_scales_with_number_of_fits(spark, days):
    def get_tasks_per_core(fits_per_core: int) -> int:
        trials_df = spark.range(fits_per_core * spark.sparkContext.defaultParallelism)
        fit_plan_df = trials_df.selectExpr(
            "1L AS site_id", "id AS trial", "'linear' AS learner"
        )
        with patch.object(fitting, "cogroup", wraps=fitting.cogroup) as cogroup_spy:
            fitting.fit_models(days, fit_plan_df)
        return next(
            call.args[3]
            for call in cogroup_spy.call_args_list
            if ("trial", "bigint") in call.args[1].dtypes
        )

    small, medium, large = map(get_tasks_per_core, (10, 2_000, 8_000))
    assert (
        small == fitting.TASKS_PER_CORE < medium and 3.5 * medium < large <= 4 * medium
    )
