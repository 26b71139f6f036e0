import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tapcast.operators.columns import with_sql_columns
from tapcast.operators.features import with_wetness
from tapcast.operators.series import Series, with_decayed_sums
from tests.compare import to_pandas

SERIES_SPEC = Series(("key",), "t")


def make_series_df(spark, *series: list):
    rows = [
        {"key": key, "t": 3 * t, "x": x}
        for key, values in enumerate(series)
        for t, x in enumerate(values)
    ]
    schema = pa.schema({"key": pa.int64(), "t": pa.int64(), "x": pa.float64()})
    return spark.createDataFrame(pa.Table.from_pylist(rows[::-1], schema))


@pytest.mark.parametrize(
    ("sql", "values", "expected"),
    [
        (SERIES_SPEC.prior_sum("x", 3), [1, 2, 3, 4], [None, None, 3, 5]),
        (SERIES_SPEC.prior_sum("x", 2), [1, 2, None, 4, 5], [None, 1, None, None, 4]),
        (SERIES_SPEC.trailing_mean("x", 3), [3, 6, 9], [None, None, 6]),
        (SERIES_SPEC.padded_lag("x", 2), [5, 6, 7, 8], [5, 5, 5, 6]),
        (SERIES_SPEC.padded_lag("x", 2), [5, 6], [None, None]),
        (SERIES_SPEC.carried("x")["x"], [None, 2, None, 4, None], [2, 2, 2, 4, 4]),
        (SERIES_SPEC.mean_filled("x")["x"], [None, 3, 5], [4, 3, 5]),
        (SERIES_SPEC.mean_filled("x")["x"], [None], [None]),
    ],
    ids=lambda value: "sql" if isinstance(value, str) else str(value),
)
def test_window_expressions_handle_boundaries_and_nulls(spark, sql, values, expected):
    assert [
        row.y
        for row in with_sql_columns(make_series_df(spark, values), {"y": sql})
        .orderBy("t")
        .collect()
    ] == expected


def test_decayed_sums_match_recurrence_across_blocks_and_runs_of_zeros(spark):
    rain = np.random.default_rng(1).gamma(0.3, 10, 7000)
    rain[1900:2200] = 0
    series = [list(rain), list(rain[:2049]), [9.0]]
    decays = {"fast": 0.3, "usual": 0.8, "slow": 0.999}
    actual = with_decayed_sums(
        make_series_df(spark, *series),
        SERIES_SPEC,
        {name: (d, "2 * x") for name, d in decays.items()},
    )
    actual = to_pandas(actual).sort_values(["key", "t"])
    for name, decay in decays.items():
        expected = [
            y
            for values in series
            for y in accumulate(
                values[1:], lambda acc, x: decay * acc + 2 * x, initial=0.0
            )
        ]
        np.testing.assert_allclose(actual[name], expected, rtol=1e-11)


def test_wetness_indices_match_known_values(spark):
    rain = [38.4, 19.2, 7.4]
    inflow_factor = (1 - math.exp(-0.2)) / 0.2
    days_df = make_series_df(
        spark,
        [99, 102.16662011945796, *rain],
        [99, 95.73491687273506 / inflow_factor, *rain],
    )
    actual = to_pandas(
        with_wetness(days_df, SERIES_SPEC, "x").where("t > 3")
    ).sort_values(["key", "t"])
    np.testing.assert_allclose(
        actual.api[:3],
        [120.13329609556637, 115.30663687645308, 99.64530950116249],
        1e-12,
    )
    np.testing.assert_allclose(
        actual.storage[3:],
        [113.18481599609984, 110.06973734199336, 96.82444108122056],
        1e-12,
    )


def test_decayed_sums_reject_out_of_range_decay(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        with_decayed_sums(make_series_df(spark, [1]), SERIES_SPEC, {"y": (1.0, "x")})
