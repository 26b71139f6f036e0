"""Fit and load the per-site models used to score forecasts."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, least, lit

from tapcast.domain import PARTLY_MISSING_FEATURES, SCORING_FEATURES, STUDY_LAGS
from tapcast.models import fitting, linear
from tapcast.models.ensemble import Ensemble
from tapcast.models.tuning import TunedModels
from tapcast.operators.columns import with_sql_columns
from tapcast.operators.features import SITE_SERIES, lag_columns_sql
from tapcast.operators.series import Series
from tapcast.operators.splits import filter_sites_by_min_rows
from tapcast.sources.workspace import exists, stage

RIDGE = "ridge"


class SiteModels(Protocol):
    """Interface for the per-site models used in forecasting."""

    def modelled(self, profiles: DataFrame) -> DataFrame:
        """Filter `profiles` to sites that have a model, and add a `model_version` that changes with the model."""

    def predict(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `keys` and a finite `prediction` for scoring rows built from the `modelled` profiles.

        `keys` must uniquely identify a row and include `site_id` and `date`.
        """


def fit_site_models(train_df: DataFrame, learner: str = RIDGE) -> DataFrame:
    """Fit a model on the 36 scoring features for each site with enough days of non-null demand.

    `ridge` corrects the site's statistical baseline and is scored entirely in the JVM. `learner` can also be any
    of the seven study learners.
    """
    daily_df = filter_sites_by_min_rows(train_df.dropna(subset="demand"))
    if learner == RIDGE:
        # An all-null feature is filled with the constant 0, so its coefficient is zero.
        daily_df = with_sql_columns(
            daily_df, SITE_SERIES.mean_filled(*PARTLY_MISSING_FEATURES)
        ).fillna(0.0)
        return linear.fit_baseline_corrections(daily_df, SCORING_FEATURES)
    daily_df = daily_df.withColumn("split", lit("train"))
    samples = stage(
        fitting.build_samples(daily_df, SCORING_FEATURES, PARTLY_MISSING_FEATURES)
    )
    plan = fitting.expand_by_learner(samples.select("site_id").distinct(), [learner])
    fits = fitting.fit_models(samples, plan, keep_models=True)
    return fits.select(
        "site_id", "learner", lit(list(SCORING_FEATURES)).alias("features"), "model"
    )


def load_models(spark: SparkSession, path: str, clamp: bool = False) -> SiteModels:
    """Load the models at `path`: the best tuned models, stacked ensembles or a table from `fit_site_models`.

    If `clamp` is set, ridge predictions are clamped to the demand range seen in training.
    """
    if exists(spark, f"{path}/winners"):
        return TunedModels.load(spark, path)
    if exists(spark, f"{path}/blends"):
        return _Ensembles(Ensemble.load(spark, path))
    models_df = spark.read.parquet(path).dropDuplicates(["site_id"])
    return (
        _RidgeModels(models_df, clamp)
        if "coefficients" in models_df.columns
        else _LearnerModels(models_df)
    )


@dataclass(frozen=True)
class _RidgeModels:
    """Ridge models. Coefficients are joined to the site profiles, so the daily scoring rows already include them."""

    table: DataFrame
    clamp: bool

    def modelled(self, profiles: DataFrame) -> DataFrame:
        terms = linear.terms(self.table, SCORING_FEATURES)
        return profiles.join(
            terms.selectExpr("*", f"xxhash64(*, {self.clamp}) AS model_version"),
            "site_id",
        )

    def predict(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        prediction = linear.prediction(SCORING_FEATURES, gaps_at_mean=True)
        if self.clamp:
            prediction = least(greatest(prediction, "min_demand"), "max_demand")
        return df.select(*keys, prediction.alias("prediction"))


@dataclass(frozen=True)
class _LearnerModels:
    table: DataFrame

    def modelled(self, profiles: DataFrame) -> DataFrame:
        return profiles.join(fitting.compute_model_versions(self.table), "site_id")

    def predict(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        features_df = stage(
            df.select(*keys, fitting.feature_vector(df, SCORING_FEATURES))
        )
        return fitting.score(features_df, self.table.select("site_id", "model"))


@dataclass(frozen=True)
class _Ensembles:
    """Stacked ensembles. They may use the extra lag features in `STUDY_LAGS`, so those are added before scoring."""

    ensemble: Ensemble

    def modelled(self, profiles: DataFrame) -> DataFrame:
        return profiles.join(
            fitting.compute_model_versions(self.ensemble.stack), "site_id"
        )

    def predict(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        series = Series(tuple(key for key in keys if key != "date"))
        lags = {
            name: (source, offset)
            for name, (source, offset) in STUDY_LAGS.items()
            if source != "demand"
        }
        return self.ensemble.predict(
            with_sql_columns(df, lag_columns_sql(series, lags)), keys
        )
