"""Run many small model fits as one Spark job.

A study is defined by a *plan*, a DataFrame with one row per fit: a site, a learner and optionally a feature subset,
a holdout fold and hyperparameters. The plan is split into buckets of roughly equal cost, and each bucket is
cogrouped with a copy of its site's *samples*. A site has at most one sample per day, so bucket size is bounded.
Sites with long histories get more buckets, and the more sites there are to occupy the cores, the fewer buckets and
copies each one needs. Low-cost sites share a bucket, where their boosted trees are trained as a batch.

A forest is split into *subforests* (indexed by the `grove` column), which are trained in different buckets. Spark
then averages their predictions and sums their split gains. Tree nodes are stored as array columns.

MLlib would run these fits sequentially, with several cluster-wide jobs per tree.

Samples have the columns `obs_date`, `demand`, `split`, `features` and, for cross-validation, `fold`. A plan
has `learner` and optionally `columns` (indices into `features`), `fold`, `fold_round` (values above 0 reshuffle
the folds) and `settings` (JSON). Any other plan columns are passed through to the output.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from tapcast.domain import FOLDS, SEED
from tapcast.functions.stats import fingerprint, has_multiple_values
from tapcast.models.arrays import apply_in_shards, cogroup, extend_schema, to_matrix
from tapcast.models.learners import (
    FOREST_LEARNERS,
    MODEL_TYPE,
    Model,
    FitOptions,
    TrainingSet,
)
from tapcast.operators import splits
from tapcast.operators.columns import with_sql_columns
from tapcast.operators.layout import (
    join_without_broadcast,
    repartition_by_keys,
    get_partition_count,
)
from tapcast.operators.series import Series
from tapcast.sources.workspace import stage

# Fixed overhead per fit. All costs are measured in sample rows.
FIT_OVERHEAD_ROWS = 500

# Use enough tasks and buckets to balance the load. The target cost per bucket is clamped to this range.
TASKS_PER_CORE = 6
BUCKETS_PER_TASK = 16
BUCKET_COST_RANGE = (5_000, 500_000)

# Large studies get more tasks instead of longer ones, so cores do not sit idle waiting for stragglers.
TARGET_TASK_COST = 60_000

# Upper bound on the average number of samples in a bucket shared by several sites.
SHARED_BUCKET_ROWS = 30_000

TREES_PER_SUBFOREST = 25


class _FitResult(NamedTuple):
    """A fitted model or subforest, with its weight (`share`), holdout mask (`hidden`) and holdout predictions."""

    share: float
    model: Model
    gains: np.ndarray
    hidden: np.ndarray
    predictions: np.ndarray


def feature_vector(df: DataFrame, features: Sequence[str]) -> Column:
    """Build the `features` array column. Features missing from `df` are all null, and the learners skip them."""
    values = ", ".join(
        f"`{name}`" if name in df.columns else "NULL" for name in features
    )
    return expr(f"cast(array({values}) AS array<double>) AS features")


def build_samples(
    daily_df: DataFrame, features: Sequence[str], with_gaps: Sequence[str]
) -> DataFrame:
    """Build samples from daily rows with a `split` column.

    Features listed in `with_gaps` are forward-filled, then backward-filled, within each site and split.
    """
    filled_df = with_sql_columns(
        daily_df, Series(("site_id", "split"), "obs_date").carried(*with_gaps)
    )
    return filled_df.select(
        "site_id", "obs_date", "demand", "split", feature_vector(daily_df, features)
    )


def with_folds(samples: DataFrame, n_folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Assign a cross-validation `fold` to each training row. Test rows get null."""
    fold = splits.fold(["site_id", "split"], n_folds, seed)
    return samples.withColumn("fold", when(col("split") == "train", fold))


def expand_plan(
    plan: DataFrame, variants: Sequence[Mapping[str, Any]], columns: str
) -> DataFrame:
    """Repeat every plan row for each of the constant `variants`. `columns` is their schema as a DDL string."""
    constants = from_json(lit(json.dumps(variants)), f"array<struct<{columns}>>")
    return plan.select("*", inline(constants))


def expand_by_learner(plan: DataFrame, learners: Sequence[str]) -> DataFrame:
    """Repeat every plan row for each learner."""
    return expand_plan(
        plan, [{"learner": learner} for learner in learners], "learner string"
    )


def expand_by_fold(plan: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Repeat every plan row for each holdout fold."""
    return expand_plan(plan, [{"fold": fold} for fold in range(n_folds)], "fold int")


def fit_models(
    samples: DataFrame,
    plan: DataFrame,
    keys: Sequence[str] = ("site_id",),
    keep_models: bool = False,
    options: FitOptions = FitOptions(),
) -> DataFrame:
    """Fit one model per plan row on the training samples that match its `keys`.

    Returns the plan with `unseen` (predictions for the test rows and the holdout fold), `importance` (each
    feature's fraction of a forest's total gain) and `model` (null unless `keep_models` is set).
    """

    def build_result(batch: pa.RecordBatch, fit: _FitResult) -> list:
        holdout = batch.select(["obs_date", "is_test", "demand"]).filter(fit.hidden)
        rows = holdout.append_column(
            "prediction", pa.array(fit.predictions)
        ).to_struct_array()
        serialized_model = (
            fit.model.to_row() if keep_models else pa.nulls(1, MODEL_TYPE)
        )
        return [
            pa.ListArray.from_arrays([0, len(rows)], rows),
            [fit.gains],
            serialized_model,
        ]

    schema = StructType.fromDDL(
        "unseen array<struct<obs_date date, is_test boolean, demand double, prediction double>>, gains array<double>"
    ).add("fitted", from_arrow_type(MODEL_TYPE))
    return _merge_subforests(
        _run_in_buckets(samples, plan, list(keys), options, build_result, schema),
        plan.columns,
    )


def compute_error_sums(
    samples: DataFrame,
    plan: DataFrame,
    keys: Sequence[str] = ("site_id",),
    options: FitOptions = FitOptions(),
) -> DataFrame:
    """Run the plan and add each fit's `squared` and `absolute` error sums over its `n_unseen` holdout samples.

    Errors are pre-aggregated within each task. Only subforests return residuals, which Spark has to average first.
    """

    def build_result(batch: pa.RecordBatch, fit: _FitResult) -> list:
        residuals = batch["demand"].to_numpy()[fit.hidden] - fit.predictions
        if fit.share < 1:
            return [[len(residuals)], [0.0], [0.0], [fit.share * residuals]]
        return [
            [len(residuals)],
            [np.square(residuals).sum()],
            [np.abs(residuals).sum()],
            [[]],
        ]

    schema = StructType.fromDDL(
        "n_unseen bigint, squared double, absolute double, residuals array<double>"
    )
    subforests = _run_in_buckets(
        samples, plan, list(keys), options, build_result, schema
    )
    partial_residuals = expr(
        "sort_array(collect_list(struct(grove, residuals))).residuals AS parts"
    )
    error_sums = [F.sum(name).alias(name) for name in ("squared", "absolute")]
    residuals = "aggregate(slice(parts, 2, size(parts)), parts[0], (sum, part) -> zip_with(sum, part, (a, b) -> a + b))"
    return (
        subforests.groupBy(*plan.columns, "n_unseen")
        .agg(partial_residuals, *error_sums)
        .selectExpr(
            *plan.columns,
            "n_unseen",
            f"aggregate({residuals}, squared, (sum, error) -> sum + error * error) AS squared",
            f"aggregate({residuals}, absolute, (sum, error) -> sum + abs(error)) AS absolute",
        )
    )


def compute_holdout_metrics(
    samples: DataFrame, plan: DataFrame, options: FitOptions = FitOptions()
) -> DataFrame:
    """Run a plan without folds, and add each fit's `n_test`, `rmse`, `mae` and `r2` on its site's test samples."""
    fits = compute_error_sums(samples, plan, options=options)
    mse = expr("squared / n_test")
    mae = expr("absolute / n_test")
    variance = when(has_multiple_values("demand"), var_pop("demand")).alias("variance")
    site_stats = (
        samples.where(col("split") == "test")
        .groupBy("site_id")
        .agg(count("*").alias("n_test"), variance)
    )
    metrics = (
        sqrt(mse).alias("rmse"),
        mae.alias("mae"),
        (1 - try_divide(mse, "variance")).alias("r2"),
    )
    return fits.join(site_stats, "site_id").select(*plan.columns, "n_test", *metrics)


def explode_holdout_predictions(fits: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return one row per fit and holdout sample, with `id_cols`, `obs_date`, `split`, `demand` and `prediction`."""
    exploded_df = fits.select(*id_cols, inline("unseen"))
    return exploded_df.withColumn("split", splits.split_label(~col("is_test"))).drop(
        "is_test"
    )


def compute_model_versions(fits: DataFrame) -> DataFrame:
    """Compute each site's `model_version` as a hash of its stored models."""
    return fits.groupBy("site_id").agg(fingerprint(["model"]).alias("model_version"))


def score(
    df: DataFrame, models: DataFrame, keys: Sequence[str] = ("site_id",)
) -> DataFrame:
    """Score each row with every stored model that matches its `keys`. Rows without a model are dropped.

    The result has the columns of `df` except `features`, those of `models` except `model`, and `prediction`.
    """
    metadata_schema = models.drop("model", *keys).schema
    schema = extend_schema(
        StructType([*df.drop("features").schema, *metadata_schema]), "prediction double"
    )

    def score_shard(shard: pa.Table, shard_models: pa.Table) -> pa.Table:
        x = to_matrix(shard["features"])
        predictions = [_predict(subforests, x) for subforests in shard_models["model"]]
        model_idx, row_idx = np.divmod(
            np.arange(len(shard_models) * len(shard)), len(shard)
        )
        scored = (
            shard.drop_columns("features")
            .take(row_idx)
            .append_column("prediction", predictions)
        )
        for name in metadata_schema.names:
            scored = scored.append_column(name, shard_models[name].take(model_idx))
        return scored

    return apply_in_shards(df, models, keys, score_shard, schema)


def _split_into_subforests(plan: DataFrame, trees: int) -> DataFrame:
    """Expand each forest into one row per subforest, with its index (`grove`) and fraction of the trees (`share`).

    Other learners keep a single row with a share of 1.
    """
    forest_shares = [
        min(TREES_PER_SUBFOREST, trees - start) / trees
        for start in range(0, trees, TREES_PER_SUBFOREST)
    ]
    shares = when(col("learner").isin(*FOREST_LEARNERS), lit(forest_shares)).otherwise(
        lit([1.0])
    )
    return plan.select("*", posexplode(shares).alias("grove", "share"))


def _merge_subforests(subforests: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Merge subforest results into one row per fit.

    The weighted mean is centred on the first subforest's prediction, so identical predictions stay exactly equal.
    """
    collected = expr(
        "sort_array(collect_list(struct(grove, share, unseen, gains, fitted))) AS groves"
    )
    mean = "aggregate(groves, day.prediction, (sum, g) -> sum + g.share * (g.unseen[at].prediction - day.prediction))"
    merged_df = (
        subforests.groupBy(*id_cols)
        .agg(collected)
        .selectExpr(
            *id_cols,
            f"transform(groves[0].unseen, (day, at) -> struct(day.obs_date, day.is_test, day.demand, {mean} prediction))",
            "transform(groves[0].gains, (gain, at) -> aggregate(groves, 0D, (sum, g) -> sum + g.gains[at]))",
            "if(groves[0].fitted IS NULL, NULL, transform(groves, g -> struct(g.share, g.fitted)))",
        )
    )
    normalized = "transform(importance, gain -> if(gain = 0, 0, gain / aggregate(importance, 0D, (sum, g) -> sum + g)))"
    return merged_df.toDF(*id_cols, "unseen", "importance", "model").withColumn(
        "importance", expr(normalized)
    )


def _predict(subforests: pa.ListScalar, x: np.ndarray) -> np.ndarray:
    predictions = np.array(
        [Model.from_row(row["fitted"]).predict(x) for row in subforests]
    )
    return predictions[0] + np.array([row["share"].as_py() for row in subforests]) @ (
        predictions - predictions[0]
    )


def _assign_buckets(plan: DataFrame, samples: DataFrame, keys: list[str]) -> DataFrame:
    """Add each fit's estimated cost (`_work`) and bucket ID (`_lane`).

    Round-robin assignment in learner order balances cheap and expensive fits across buckets. Sites too small to
    fill a bucket are hashed into shared buckets, whose number depends on cost and row count.
    """
    cost_df = plan.join(
        samples.groupBy(*keys).agg((count("*") + FIT_OVERHEAD_ROWS).alias("_work")),
        keys,
    )
    cost_df = cost_df.withColumn("_all_work", cost_df.agg(F.sum("_work")).scalar())
    target_cost = col("_all_work") / (
        get_partition_count(plan.sparkSession, TASKS_PER_CORE) * BUCKETS_PER_TASK
    )
    min_cost, max_cost = map(lit, BUCKET_COST_RANGE)
    bucket_cost = least(greatest(target_cost, min_cost), max_cost)
    window = Window.partitionBy(*keys).orderBy("learner", *plan.columns)
    site_cost = F.sum("_work").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    dedicated_bucket = xxhash64(
        *keys, row_number().over(window) % ceil(site_cost / bucket_cost)
    )
    n_shared = ceil(
        col("_all_work")
        / least(bucket_cost, site_cost / col("_work") * SHARED_BUCKET_ROWS)
    )
    bucket = when(site_cost > bucket_cost, dedicated_bucket).otherwise(
        pmod(xxhash64(*keys), n_shared)
    )
    return cost_df.select(*plan.columns, "_work", bucket.alias("_lane"))


def _estimate_tasks_per_core(bucketed_plan: DataFrame) -> int:
    """Estimate tasks per core so each task costs about `TARGET_TASK_COST`, or holds one bucket if buckets cost more."""
    total_cost, n_buckets = bucketed_plan.agg(
        F.sum("_work"), count_distinct("_lane")
    ).first()
    n_tasks = min((total_cost or 0) / TARGET_TASK_COST, n_buckets)
    return max(
        TASKS_PER_CORE,
        math.ceil(n_tasks / bucketed_plan.sparkSession.sparkContext.defaultParallelism),
    )


def _run_in_buckets(
    samples: DataFrame,
    plan: DataFrame,
    keys: list[str],
    options: FitOptions,
    build_result: Callable[[pa.RecordBatch, _FitResult], list],
    result_schema: StructType,
) -> DataFrame:
    """Run the plan in buckets and return one row per subforest or non-forest fit.

    Each row has its plan columns, followed by the `result_schema` columns produced by `build_result`.
    """
    subforest_plan = _split_into_subforests(plan, options.forest_trees)
    id_cols = subforest_plan.columns
    schema = StructType([*subforest_plan.schema.toNullable(), *result_schema])
    arrow_schema = to_arrow_schema(schema)
    result_arrow_schema = to_arrow_schema(result_schema)

    def run_bucket(bucket_samples: pa.Table, fits: pa.Table) -> pa.Table:
        results = _run_fits(bucket_samples, fits.to_pylist(), keys, options)
        tables = {
            i: pa.table(build_result(batch, fit), schema=result_arrow_schema)
            for i, batch, fit in results
        }
        rows = [tables[i] for i in range(len(fits))]
        return pa.table(
            [*fits.select(id_cols).columns, *pa.concat_tables(rows).combine_chunks()],
            schema=arrow_schema,
        )

    buckets = stage(_assign_buckets(subforest_plan, samples, keys))
    df = samples.withColumn("is_test", col("split") == "test")
    replicated = join_without_broadcast(
        repartition_by_keys(df, keys), buckets.select(*keys, "_lane").distinct(), keys
    )
    return cogroup(
        replicated, buckets, ["_lane"], _estimate_tasks_per_core(buckets)
    ).applyInArrow(run_bucket, schema)


def _run_fits(
    samples: pa.Table, fits: list[dict], keys: list[str], options: FitOptions
) -> Iterator[tuple[int, pa.RecordBatch, _FitResult]]:
    """Yield each fit's index, site samples and result. Fits with the same learner and settings run as a batch."""

    @cache
    def get_site_samples(site: tuple) -> tuple[pa.RecordBatch, np.ndarray]:
        site_mask = reduce(
            pc.and_, [pc.equal(samples[key], value) for key, value in zip(keys, site)]
        )
        (batch,) = (
            samples.filter(site_mask).sort_by("obs_date").combine_chunks().to_batches()
        )
        return batch, to_matrix(batch["features"])

    @cache
    def split_holdout(
        site: tuple, fold: int | None, fold_round: int | None
    ) -> tuple[np.ndarray, TrainingSet]:
        batch, x = get_site_samples(site)
        is_test = batch["is_test"].to_numpy(zero_copy_only=False)
        is_holdout = is_test.copy()
        if fold is not None:
            folds = batch["fold"].to_numpy(zero_copy_only=False)[~is_test]
            if fold_round:
                folds = np.random.default_rng([options.seed, fold_round]).permutation(
                    folds
                )
            is_holdout[~is_test] = folds == fold
        return is_holdout, TrainingSet(
            x[~is_holdout], batch["demand"].to_numpy()[~is_holdout]
        )

    fits_by_config = defaultdict(list)
    for i, fit in enumerate(fits):
        site, fold = tuple(fit[key] for key in keys), fit.get("fold")
        is_holdout, training_set = split_holdout(site, fold, fit.get("fold_round"))
        rng = np.random.default_rng(
            [options.seed, 0 if fold is None else fold + 1, fit["grove"]]
        )
        request = training_set, rng, fit.get("columns")
        fits_by_config[fit["learner"], fit.get("settings"), fit["share"]].append(
            (request, i, site, is_holdout)
        )

    for (learner, overrides, share), group in fits_by_config.items():
        settings = options.settings(learner) | json.loads(overrides or "{}")
        if learner in FOREST_LEARNERS:
            settings["trees"] = round(share * options.forest_trees)
        models = TrainingSet.fit_alike(
            learner, [request for request, *_ in group], settings
        )
        for (_, i, site, is_holdout), (model, gains) in zip(group, models):
            batch, x = get_site_samples(site)
            yield i, batch, _FitResult(
                share, model, gains, is_holdout, model.predict(x[is_holdout])
            )
