"""Jobs that consolidate stored predictions and evaluate them against observed demand."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    regr_intercept,
    regr_slope,
    when,
    year,
)

from tapcast.functions.dates import season
from tapcast.functions.stats import error_metrics, has_multiple_values
from tapcast.operators.layout import join_lookup
from tapcast.operators.slots import merge_period_predictions
from tapcast.sources import records
from tapcast.sources.results import publish_area_results
from tapcast.sources.tables import Tables
from tapcast.sources.workspace import resolve_output_folder, stage

SITE_PERIOD_KEYS = ("site_id", "period_name")


def forecast_consolidation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Merge the stored predictions of all periods into one date-by-site CSV per area.

    Files are written to the `run_date` partition (default: today). Rerunning for the same date overwrites it.
    """
    tables = Tables(spark, data_dir)
    wide_df = stage(
        merge_period_predictions(
            records.with_valid_date(tables["stored_predictions"]), tables["sites"]
        )
    )
    partition_path = f"{resolve_output_folder(spark, output_dir)}/full_results/run_date={run_date or date.today()}"
    publish_area_results(wide_df, tables["sites"], partition_path)
    return wide_df


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored predictions for all periods, keeping duplicates; `n_same_day` counts rows per site and date."""
    df = records.with_valid_date(Tables(spark, data_dir)["stored_predictions"])
    keys = ["site_id", "date"]
    duplicate_counts_df = (
        df.groupBy(*keys).agg(count("*").alias("n_same_day")).filter("n_same_day > 1")
    )
    df = join_lookup(df, stage(duplicate_counts_df), keys, "left").fillna(
        {"n_same_day": 1}
    )
    return df.select(
        *SITE_PERIOD_KEYS, "date", "prediction", "restriction_level", "n_same_day"
    )


def predicted_vs_observed(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Return stored predictions with observed demand and the restriction level for an inclusive date range."""
    df = _join_observed_demand(Tables(spark, data_dir), SITE_PERIOD_KEYS, "left")
    df = df.filter(col("date").between(first_day, last_day))
    return df.select(
        *SITE_PERIOD_KEYS,
        "date",
        "prediction",
        "restriction_level",
        "observed",
        "residual",
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error metrics per site and period, excluding days without observed demand."""
    df = _join_observed_demand(Tables(spark, data_dir), SITE_PERIOD_KEYS).dropna(
        subset="prediction"
    )
    return df.groupBy(*SITE_PERIOD_KEYS).agg(
        count("*").alias("n_days"), *error_metrics("observed")
    )


def calibration_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress predicted on observed demand per site and period.

    A slope below 1 means the predictions understate changes in demand.
    """
    df = _join_observed_demand(Tables(spark, data_dir), SITE_PERIOD_KEYS).dropna(
        subset="prediction"
    )
    return df.groupBy(*SITE_PERIOD_KEYS).agg(
        count("*").alias("n_days"),
        when(
            has_multiple_values("observed"), regr_slope("prediction", "observed")
        ).alias("slope"),
        when(
            has_multiple_values("observed"), regr_intercept("prediction", "observed")
        ).alias("intercept"),
        F.min("observed").alias("observed_min"),
        F.max("observed").alias("observed_max"),
    )


def seasonal_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias of stored predictions per site, year and season."""
    df = _join_observed_demand(Tables(spark, data_dir), ["site_id"]).dropna(
        subset="prediction"
    )
    return df.groupBy(
        "site_id", year("date").alias("year_no"), season("date").alias("season")
    ).agg(
        count("*").alias("n_days"),
        avg("observed").alias("mean_observed"),
        avg("residual").alias("mean_residual"),
        count_if(col("prediction") < col("observed")).alias("under_days"),
    )


def _join_observed_demand(
    tables: Tables, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    predictions_df = records.get_max_predictions(tables["stored_predictions"], keys)
    demand_df = records.site_demand(tables["observed_demand"], tables["sites"])
    observed_df = demand_df.select("site_id", "date", col("demand").alias("observed"))
    joined_df = predictions_df.join(observed_df, ["site_id", "date"], how)
    return joined_df.withColumn("residual", col("observed") - col("prediction"))
