"""Helpers to read results and compare them, ignoring row order and floating-point noise."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tapcast.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str, **extra_tables: pd.DataFrame) -> pa.Table:
    """Run DuckDB SQL over the tables in a data folder and any additional named DataFrames.

    The tables are loaded through Arrow, because DuckDB misses NaN values in an all-NaN Parquet column.
    """
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        for name, df in extra_tables.items():
            conn.register(name, df)
        return pa.table(conn.sql(sql))


def parametrize_jobs(*names: str):
    """Parametrize a test that takes `name` and `run` over the given jobs."""
    return pytest.mark.parametrize(
        "name", [pytest.param(name, marks=pytest.mark.job(name)) for name in names]
    )


def to_pandas(result: DataFrame) -> pd.DataFrame:
    return result.toArrow().to_pandas()


def written(folder: Path) -> pd.DataFrame:
    """Read a Parquet output table without Spark."""
    with duckdb.connect() as conn:
        return pa.table(
            conn.sql(f"FROM read_parquet('{folder}/**/*.parquet')")
        ).to_pandas()


def read_single_csv(folder: Path, suffix: str = ".csv", **options) -> pd.DataFrame:
    """Read the only CSV file in a folder."""
    (path,) = folder.glob(f"*{suffix}")
    return pd.read_csv(path, float_precision="round_trip", **options)


def relative_absolute_error(df: pd.DataFrame, site_means: pd.Series) -> float:
    """Return the absolute error of `prediction` relative to a baseline that predicts each site's mean."""
    assert np.isfinite(df.prediction).all()
    return (df.demand - df.prediction).abs().sum() / (
        df.demand - df.site_id.map(site_means)
    ).abs().sum()


def split_by_time(
    df: pd.DataFrame, train_fraction: float
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split days with non-null demand chronologically into train and test sets, for sites with at least 100."""
    df = df.dropna(subset="demand").sort_values(["site_id", "obs_date"])
    n_days = df.groupby("site_id").demand.transform("size")
    is_train = df.groupby("site_id").cumcount() < np.floor(train_fraction * n_days)
    return df[(n_days >= 100) & is_train], df[(n_days >= 100) & ~is_train]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    actual, expected = (
        _sorted(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert [(f.name, _kind(f.type)) for f in actual.schema] == [
        (f.name, _kind(f.type)) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col.cast(actual_col.type)), name


def _kind(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list of {_kind(data_type.value_type)}"
    if pa.types.is_timestamp(data_type):
        return f"timestamp {'with' if data_type.tz else 'without'} time zone"
    return str(data_type).removeprefix("large_")


def _sorted(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
