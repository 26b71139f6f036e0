"""Per-site train/test splits and reports on the drift between them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    isnull,
    stddev_samp,
    when,
)

from tapcast.domain import FOLDS, LIGHT_RESTRICTION, SEED, SPLIT_DATE
from tapcast.functions.stats import percentage
from tapcast.operators import splits
from tapcast.operators.features import SITE_SERIES
from tapcast.sources.records import site_days
from tapcast.sources.tables import Tables


def time_split(
    spark: SparkSession, data_dir: str, cut_off: date = SPLIT_DATE
) -> DataFrame:
    """Split each site's days chronologically into train and test: at 70% and 80% of its rows, and at `cut_off`."""
    return site_days(Tables(spark, data_dir)["training_days"]).select(
        "site_id",
        "obs_date",
        expr(SITE_SERIES.row_no).cast("bigint").alias("row_no"),
        splits.split_label(splits.is_in_first_fraction(0.7)).alias("split_70"),
        splits.split_label(splits.is_in_first_fraction(0.8)).alias("split_80"),
        splits.split_label(col("obs_date") <= cut_off).alias("split_date"),
    )


def stratified_split(
    spark: SparkSession, data_dir: str, share: float = 0.7, seed: int = SEED
) -> DataFrame:
    """Randomly split each site's days into train and test, stratified by restriction level."""
    days_df = splits.with_stratified_split(
        site_days(Tables(spark, data_dir)["training_days"]), share, seed
    )
    return days_df.select("site_id", "obs_date", "stratum", "n_stratum", "split")


def kfold_assignment(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign each site's days with non-null demand to folds of near-equal size."""
    days_df = site_days(Tables(spark, data_dir)["training_days"]).dropna(
        subset="demand"
    )
    return days_df.select(
        "site_id",
        "obs_date",
        count("*").over(Window.partitionBy("site_id")).alias("n_site"),
        splits.fold(["site_id"], folds, seed).alias("fold"),
    )


def drift_report(
    spark: SparkSession, data_dir: str, cut_off: date = SPLIT_DATE
) -> DataFrame:
    """Compare each site's demand and restrictions before and after the cut-off date.

    A large `unrestricted_shift` indicates demand drift that restrictions do not explain.
    """
    level = col("restriction_level")
    restricted_days = count_if(level > LIGHT_RESTRICTION)
    split_stats_df = (
        _split_at_date(cut_off, Tables(spark, data_dir))
        .groupBy("site_id", "split")
        .agg(
            count("*").alias("n_rows"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            avg("demand").alias("demand_mean"),
            stddev_samp("demand").alias("demand_std"),
            count_if(isnull("demand")).alias("demand_nulls"),
            avg(level).alias("level_mean"),
            restricted_days.alias("restricted_days"),
            percentage(restricted_days, count("*")).alias("restricted_pct"),
            avg(when(level <= LIGHT_RESTRICTION, col("demand"))).alias(
                "unrestricted_mean"
            ),
        )
    )
    means = collect_list("unrestricted_mean").over(Window.partitionBy("site_id"))
    return split_stats_df.withColumn(
        "unrestricted_shift", F.abs(get(means, 0) - get(means, 1))
    )


def restriction_distribution(
    spark: SparkSession, data_dir: str, cut_off: date = SPLIT_DATE
) -> DataFrame:
    """Count each site's days per restriction level in the train and test sets, split at the cut-off date."""
    days_df = _split_at_date(cut_off, Tables(spark, data_dir))
    level_counts_df = days_df.groupBy("site_id", "split", "restriction_level").agg(
        count("*").alias("n_days")
    )
    total_days = F.sum("n_days").over(Window.partitionBy("site_id", "split"))
    return level_counts_df.withColumn(
        "share_pct", percentage("n_days", total_days)
    ).dropna(subset="restriction_level")


def _split_at_date(cut_off: date, tables: Tables) -> DataFrame:
    return site_days(tables["training_days"]).withColumn(
        "split", splits.split_label(col("obs_date") <= cut_off)
    )
