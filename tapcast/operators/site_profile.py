"""Per-site profiling of the daily training data."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    kurtosis,
    row_number,
    skewness,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tapcast.domain import NUMERIC_COLUMNS, PREDICTORS, SEED
from tapcast.functions.stats import percentage, has_multiple_values
from tapcast.models.arrays import extend_schema
from tapcast.models.isolation import compute_anomaly_scores
from tapcast.operators.correlation import pair_correlations
from tapcast.operators.layout import join_without_broadcast
from tapcast.operators.outliers import judged_cells, median_and_outliers
from tapcast.operators.ranking import with_site_rank
from tapcast.operators.splits import filter_sites_by_min_rows, random_order_window

HISTOGRAM_BINS = 20
PROFILED_FEATURES = {"doy": "dayofyear(obs_date)", "wday": "weekday(obs_date)"} | {
    name: name for name in PREDICTORS
}

# Smoothing pseudo-count: shrinks a bin's mean demand towards the site mean by adding this many average days.
_PRIOR_DAYS = 2
_SITE_WINDOW = "OVER (PARTITION BY site_id)"
_STATS_SCHEMA = "mean double, median double, min double, max double, outlier_pct double"


def feature_statistics(days: DataFrame) -> DataFrame:
    """Compute the non-null percentage, mean, median, range and outlier percentage per site and numeric feature."""

    def describe(site_table: pa.Table) -> Iterator[tuple]:
        for name in NUMERIC_COLUMNS:
            n_values = len(site_table) - site_table[name].null_count
            yield name, n_values, 100.0 * n_values / len(
                site_table
            ), *_compute_summary_stats(site_table[name])

    output_ddl = (
        f"column_name string, n_values bigint, numeric_pct double, {_STATS_SCHEMA}"
    )
    return _apply_per_site(
        days.select("site_id", *NUMERIC_COLUMNS), describe, output_ddl
    )


def target_statistics(days: DataFrame) -> DataFrame:
    """Summarise the nulls, distribution and outliers of demand per site. A normal distribution has `kurtosis` 3."""
    return (
        judged_cells(days, ["demand"])
        .groupBy("site_id")
        .agg(
            count("*").alias("n_rows"),
            percentage(count_if(isnull("value")), count("*")).alias("missing_pct"),
            count_distinct("value").alias("n_distinct"),
            *_summary_aggregates(),
            when(has_multiple_values("value"), skewness("value")).alias("skew"),
            when(has_multiple_values("value"), kurtosis("value") + 3).alias("kurtosis"),
            _outlier_percentage(),
        )
    )


def find_outliers(days: DataFrame) -> DataFrame:
    """Return the outliers in demand and the numeric features, with the statistics used to flag them."""
    return (
        judged_cells(days, ["demand", *NUMERIC_COLUMNS])
        .where("is_outlier")
        .drop("is_outlier")
    )


def compute_target_histogram(days: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Group demand into equal-width bins numbered from 0, with low outliers in bin -1 and high ones in bin `bins`."""
    flagged_values = judged_cells(days.dropna(subset="demand"), ["demand"]).selectExpr(
        "*",
        *[
            f"{bound}(if(is_outlier, NULL, value)) {_SITE_WINDOW} AS usual_{bound}"
            for bound in ("min", "max")
        ],
    )
    bin_no = f"""CASE
        WHEN is_outlier THEN if(value < median, -1, {bins})
        WHEN usual_min = usual_max THEN 0
        ELSE least({bins - 1}, int({bins} * (value - usual_min) / (usual_max - usual_min))) END"""
    return flagged_values.groupBy("site_id", expr(bin_no).alias("bin_no")).agg(
        count("*").alias("n_days"),
        avg("value").alias("mean_demand"),
        F.min("value").alias("min_demand"),
        F.max("value").alias("max_demand"),
    )


def sample(days: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample up to `size` random days per site, adding the site's total day count as `n_site`."""
    random_rank = row_number().over(random_order_window(["site_id"], "sample", seed))
    ranked = days.withColumns(
        {"n_site": expr(f"count(*) {_SITE_WINDOW}"), "_draw": random_rank}
    )
    return ranked.where(col("_draw") <= size).drop("_draw")


def correlations(days: DataFrame) -> DataFrame:
    """Compute pairwise correlations of demand and the predictors per site, using days where both are non-null."""
    pairs = list(combinations(sorted(["demand", *PREDICTORS]), 2))
    return pair_correlations(days, ["site_id"], pairs).drop("n_rows", "n_gaps_a")


def profile_distributions(days: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute summary statistics and correlation with demand per site and feature, given days with demand."""

    def describe(site_table: pa.Table) -> Iterator[tuple]:
        for name in features:
            n_values = len(site_table) - site_table[name].null_count
            yield (
                (
                    name,
                    n_values,
                    *_compute_summary_stats(site_table[name]),
                    _pairwise_correlation(site_table, name, "demand")[1],
                )
                if n_values
                else (name, 0)
            )

    inputs = days.select(*dict.fromkeys(["site_id", "demand", *features]))
    return _apply_per_site(
        inputs,
        describe,
        f"feature string, n_values bigint, {_STATS_SCHEMA}, correlation double",
    )


def correlate_top_features(
    days: DataFrame, features: Sequence[str], top_features: DataFrame
) -> DataFrame:
    """Compute pairwise correlations of the `features` listed for each site in `top_features` (site_id, feature)."""
    names = sorted(features)

    def correlate(site_table: pa.Table) -> Iterator[tuple]:
        selected = [
            name
            for name, flag in zip(names, site_table["_leading"][0].as_py())
            if flag == "1"
        ]
        for a, b in combinations(selected, 2):
            yield a, b, *_pairwise_correlation(site_table, a, b)

    # The selection is repeated on every row, so encode it as one character per feature rather than a list of names.
    flags = ", ".join(f"int(bool_or(feature = '{name}'))" for name in names)
    feature_masks = top_features.groupBy("site_id").agg(
        expr(f"concat({flags}) AS _leading")
    )
    inputs = join_without_broadcast(
        days.select("site_id", *features), feature_masks, ["site_id"]
    )
    return _apply_per_site(
        inputs,
        correlate,
        "feature_a string, feature_b string, n_pairs bigint, correlation double",
    )


def feature_power(
    days: DataFrame, features: Mapping[str, str] = PROFILED_FEATURES, seed: int = SEED
) -> DataFrame:
    """Rank features, given as SQL, by their power to predict demand, measured as validation R2 clipped at 0.

    The model predicts the mean demand per feature bin, with bin width set by Scott's rule. The split is
    stratified by sorting days by demand and randomly holding out one of every five.
    """
    days = with_site_rank(
        filter_sites_by_min_rows(days.dropna(subset="demand")),
        "place",
        "demand",
        "obs_date",
    )
    is_train_sql = (
        f"(place - 1) % 5 != pmod(xxhash64({seed}, site_id, (place - 1) div 5), 5)"
    )

    def score_features(site_table: pa.Table) -> Iterator[tuple]:
        site_table = site_table.sort_by("place")
        is_train = site_table["is_fit"].to_numpy()
        demand = site_table["demand"].to_numpy()
        y = demand - demand[is_train].mean()
        for i, name in enumerate(features):
            yield name, _binned_r2(site_table[f"value_{i}"].to_numpy(), y, is_train)

    feature_exprs = [
        f"double({sql}) AS value_{i}" for i, sql in enumerate(features.values())
    ]
    inputs = days.selectExpr(
        "site_id", "place", "demand", f"{is_train_sql} AS is_fit", *feature_exprs
    )
    scores = _apply_per_site(inputs, score_features, "feature string, power double")
    return with_site_rank(scores, "power_rank", desc("power"), "feature")


def anomalies(days: DataFrame, seed: int = SEED) -> DataFrame:
    """Compute an isolation `score` for each day without nulls and rank each site's days, most anomalous first."""
    columns = ("demand", *NUMERIC_COLUMNS)
    scores = compute_anomaly_scores(
        filter_sites_by_min_rows(days.dropna(subset=columns)), columns, seed=seed
    )
    ranked = with_site_rank(
        scores.withColumn("is_anomaly", col("score") < 0),
        "anomaly_rank",
        "score",
        "obs_date",
    )
    return ranked.withColumn("anomaly_rank", col("anomaly_rank").cast("bigint"))


def _apply_per_site(
    days: DataFrame, profile_fn: Callable[[pa.Table], Iterator[tuple]], output_ddl: str
) -> DataFrame:
    """Apply `profile_fn` to each site, returning `site_id` and the `output_ddl` columns. Short rows are null-padded.

    A site has at most one row per day. Processing it as one group avoids unpivoting to a row per day and feature.
    """
    schema = extend_schema(days.select("site_id").schema, output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def profile_site(site_table: pa.Table) -> pa.Table:
        site_id = site_table["site_id"][0].as_py()
        rows = [
            dict(zip(schema.names, (site_id, *row)))
            for row in profile_fn(site_table.combine_chunks())
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    return days.groupBy("site_id").applyInArrow(profile_site, schema)


def _compute_summary_stats(column: pa.ChunkedArray) -> tuple[float, ...]:
    """Return the `_STATS_SCHEMA` statistics of a column's non-null values, or an empty tuple if there are none."""
    values = np.sort(column.drop_null().to_numpy()).astype(float)
    if not len(values):
        return ()
    median, n_outliers = median_and_outliers(values)
    return (
        values.mean(),
        median,
        values[0],
        values[-1],
        100.0 * n_outliers / len(values),
    )


def _pairwise_correlation(
    site_table: pa.Table, column_a: str, column_b: str
) -> tuple[int, float | None]:
    """Return the number of non-null pairs and their correlation, which is None for empty or constant input."""
    x, y = (
        column.to_numpy()
        for column in site_table.select([column_a, column_b]).drop_null().columns
    )
    if not len(x) or x.min() == x.max() or y.min() == y.max():
        return len(x), None
    x, y = x - x[0], y - y[0]
    x, y = x - x.mean(), y - y.mean()
    scale = np.sqrt(x @ x) * np.sqrt(y @ y)
    return len(x), x @ y / scale if scale else None


def _binned_r2(values: np.ndarray, y: np.ndarray, is_train: np.ndarray) -> float:
    """Return the validation R2, clipped at 0, of predicting centred demand `y` by bin means. NaNs share one bin."""
    x_train = values[is_train & ~np.isnan(values)]
    y_val = y[~is_train]
    bin_width = (
        3.49 * np.std(x_train - x_train[0]) / np.cbrt(is_train.sum())
        if len(x_train)
        else 0
    )
    if not bin_width or y_val.min() == y_val.max():
        return 0.0
    labels, bins = np.unique(
        np.floor((values - x_train.cumsum()[-1] / len(x_train)) / bin_width),
        return_inverse=True,
    )
    sums, counts = (
        np.bincount(bins[is_train], weights, len(labels))
        for weights in (y[is_train], None)
    )
    errors = y_val - (sums / (counts + _PRIOR_DAYS))[bins[~is_train]]
    return max(0.0, 1 - np.square(errors).mean() / y_val.var())


def _summary_aggregates() -> list[Column]:
    aggregates = {
        "mean": "avg(value)",
        "median": "max(median)",
        "min": "min(value)",
        "max": "max(value)",
    }
    return [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]


def _outlier_percentage() -> Column:
    return percentage(count_if("is_outlier"), count("value")).alias("outlier_pct")
