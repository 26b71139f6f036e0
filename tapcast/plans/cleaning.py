"""Jobs that fill, drop and report missing values, and refit the seasonal factors from clean demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    month,
    size,
    trunc,
    try_divide,
)

from tapcast.domain import LIGHT_RESTRICTION, MEASURES, PREDICTORS, STAT_COLUMNS
from tapcast.functions.stats import percentage
from tapcast.operators.columns import with_sql_columns
from tapcast.operators.correlation import pair_correlations
from tapcast.operators.features import SITE_SERIES, UPLOAD_SERIES
from tapcast.operators.slots import unpivot_sites
from tapcast.sources import records
from tapcast.sources.tables import Tables


def sparse_column_cleanup(
    spark: SparkSession, data_dir: str, sparse_share: float = 0.5
) -> DataFrame:
    """Clean each upload without imputing: null out sparse measures, then drop rows with nulls in the other measures."""
    days = records.upload_days(Tables(spark, data_dir)["climate_days"])
    null_threshold = f"{UPLOAD_SERIES.length} * {sparse_share}"
    sparse_exprs = [
        f"if(count_if({name} IS NULL) {UPLOAD_SERIES.whole} >= {null_threshold}, '{name}', NULL)"
        for name in MEASURES
    ]
    days = with_sql_columns(
        days, {"dropped_columns": f"array_compact(array({', '.join(sparse_exprs)}))"}
    )
    days = with_sql_columns(
        days,
        {
            name: f"if(array_contains(dropped_columns, '{name}'), NULL, {name})"
            for name in MEASURES
        },
    )
    complete_rows = days.filter(_count_nulls(MEASURES) == size("dropped_columns"))
    return complete_rows.select("upload_id", "date", *MEASURES, "dropped_columns")


def forward_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, the nulls in each site's training history."""
    columns = (*PREDICTORS, "demand")
    null_count = _count_nulls(columns)
    days = records.site_days(Tables(spark, data_dir)["training_days"]).withColumn(
        "gaps_before", null_count
    )
    filled = with_sql_columns(days, SITE_SERIES.carried(*columns))
    return filled.select(
        "site_id",
        "obs_date",
        *columns,
        (col("gaps_before") - null_count).alias("n_filled"),
    )


def gap_correlation(
    spark: SparkSession, data_dir: str, against: str = "stat_1"
) -> DataFrame:
    """Report, per upload and column, the null percentage and the correlation with one site's baseline."""
    days = records.upload_days(Tables(spark, data_dir)["climate_days"])
    columns = ("day_of_year", *MEASURES, *STAT_COLUMNS)
    correlations = pair_correlations(
        days, ["upload_id"], [(name, against) for name in columns]
    )
    return correlations.select(
        "upload_id",
        col("column_a").alias("column_name"),
        percentage("n_gaps_a", "n_rows").alias("gap_pct"),
        "n_pairs",
        "correlation",
    )


def unrestricted_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metered demand for days that are known to have had at most light restrictions."""
    tables = Tables(spark, data_dir)
    demand = unpivot_sites(_read_unrestricted_sheets(tables), tables["sites"], "demand")
    return demand.select("site_id", "date", "demand")


def monthly_factor_refit(
    spark: SparkSession, data_dir: str, complete_month: int = 28
) -> DataFrame:
    """Recompute each site's seasonal factors: a calendar month's mean demand divided by the site's overall mean.

    Only months with at least `complete_month` unrestricted days are included, to avoid bias from partial months.
    """
    tables = Tables(spark, data_dir)
    days_in_month = count("*").over(
        Window.partitionBy("area_id", trunc("date", "month"))
    )
    sheets = _read_unrestricted_sheets(tables).withColumn(
        "days_in_month", days_in_month
    )
    demand = unpivot_sites(
        sheets.filter(col("days_in_month") >= complete_month), tables["sites"], "demand"
    )
    monthly_totals = demand.groupBy("site_id", month("date").alias("month_no")).agg(
        count("*").alias("n_days"), F.sum("demand").alias("total")
    )
    site_window = Window.partitionBy("site_id")
    site_mean = F.sum("total").over(site_window) / F.sum("n_days").over(site_window)
    factor = try_divide(col("total") / col("n_days"), site_mean)
    return monthly_totals.select("site_id", "month_no", "n_days", factor.alias("cm"))


def _count_nulls(columns: Sequence[str]) -> Column:
    return expr(" + ".join(f"int({name} IS NULL)" for name in columns))


def _read_unrestricted_sheets(tables: Tables) -> DataFrame:
    levels = records.restriction_levels(tables["restrictions"])
    unrestricted_days = levels.filter(col("restriction_level") <= LIGHT_RESTRICTION)
    # Safe to broadcast: the lookup has only one row per date.
    return records.demand_sheets(tables["observed_demand"]).join(
        broadcast(unrestricted_days), "date", "semi"
    )
