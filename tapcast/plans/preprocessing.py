"""Preprocessing jobs that are fitted on the first 80% of each site's days and applied to all days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, month, weekday

from tapcast.domain import NUMERIC_COLUMNS
from tapcast.models.projection import component, fit_components
from tapcast.operators import preprocessing
from tapcast.operators.layout import repartition_by_size
from tapcast.operators.preprocessing import FIT_SHARE, FREQUENT_COUNT, with_fitted
from tapcast.operators.splits import is_in_first_fraction, filter_sites_by_min_rows
from tapcast.sources.records import site_days
from tapcast.sources.tables import Tables

DAY_KEYS = ("site_id", "obs_date")
CATEGORICAL_COLUMNS = ("restriction_level", "month", "weekday")


def impute_with_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric nulls with the site median, add missing indicators, and fill null levels with `unknown`."""
    df = _with_fit_flag(site_days(Tables(spark, data_dir)["training_days"]))
    medians_df = preprocessing.fit_medians(df.filter("is_fit"), NUMERIC_COLUMNS)
    return preprocessing.impute(
        with_fitted(df, medians_df), NUMERIC_COLUMNS
    ).selectExpr(
        *DAY_KEYS,
        "is_fit",
        *[f"imputed[{i}] AS {name}" for i, name in enumerate(NUMERIC_COLUMNS)],
        *[f"missing[{i}] AS {name}_missing" for i, name in enumerate(NUMERIC_COLUMNS)],
        "coalesce(string(restriction_level), 'unknown') AS restriction_category",
    )


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale each site's numeric features."""
    df = _with_fit_flag(site_days(Tables(spark, data_dir)["training_days"]))
    scaler_params_df = preprocessing.fit_scales(df.filter("is_fit"), NUMERIC_COLUMNS)
    scaled_df = preprocessing.scale(with_fitted(df, scaler_params_df), NUMERIC_COLUMNS)
    return scaled_df.select(*DAY_KEYS, "is_fit", *NUMERIC_COLUMNS)


def one_hot_encoding(
    spark: SparkSession, data_dir: str, min_count: int = FREQUENT_COUNT
) -> DataFrame:
    """One-hot encode each site's frequent restriction levels, months and weekdays, in sparse form."""
    return _encode_categories(Tables(spark, data_dir), min_count).select(
        *DAY_KEYS, "width", "hot_positions"
    )


def ordinal_encoding(
    spark: SparkSession, data_dir: str, min_count: int = FREQUENT_COUNT
) -> DataFrame:
    """Ordinal-encode each site's frequent restriction levels, months and weekdays. Rare categories map to 0."""
    return _encode_categories(Tables(spark, data_dir), min_count).selectExpr(
        *DAY_KEYS,
        "codes[0] AS restriction_code",
        "codes[1] AS month_code",
        "codes[2] AS weekday_code",
    )


def quantile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each site's heavy-tailed features with their quantile ranks, leaving other features unchanged."""
    df = _with_fit_flag(
        site_days(
            repartition_by_size(Tables(spark, data_dir)["training_days"], ["site_id"])
        )
    )
    ranked_df = preprocessing.rank_extremes(df, NUMERIC_COLUMNS, among="is_fit")
    return ranked_df.select(*DAY_KEYS, *NUMERIC_COLUMNS, "ranked_columns")


def pca_projection(
    spark: SparkSession, data_dir: str, components: int = 3
) -> DataFrame:
    """Project each site's standardised weather features onto their leading principal components.

    Rows with a missing feature value are dropped.
    """
    complete_df = site_days(Tables(spark, data_dir)["training_days"]).dropna(
        subset=NUMERIC_COLUMNS
    )
    df = _with_fit_flag(filter_sites_by_min_rows(complete_df))
    pca_params_df = fit_components(
        df.filter("is_fit").withColumn("features", array(*NUMERIC_COLUMNS)), ["site_id"]
    )
    sum_template = "aggregate({}, 0D, (sum, variance) -> sum + variance)"
    variance_ratio_sql = f"try_divide({sum_template.format(f'slice(variances, 1, {components})')}, {sum_template.format('variances')})"
    return with_fitted(
        df, pca_params_df.withColumn("explained_share", expr(variance_ratio_sql))
    ).select(
        *DAY_KEYS,
        *[component(i, NUMERIC_COLUMNS).alias(f"pc{i + 1}") for i in range(components)],
        "explained_share",
    )


def _with_fit_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("is_fit", is_in_first_fraction(FIT_SHARE))


def _encode_categories(tables: Tables, min_count: int) -> DataFrame:
    df = _with_fit_flag(site_days(tables["training_days"]))
    df = df.withColumns({"month": month("obs_date"), "weekday": weekday("obs_date")})
    vocabulary_df = preprocessing.fit_vocabulary(
        df.filter("is_fit"), CATEGORICAL_COLUMNS, min_count
    )
    return preprocessing.encode(with_fitted(df, vocabulary_df), CATEGORICAL_COLUMNS)
