"""Input table cleaning: parse dates, apply corrections and remove duplicates.

Duplicates and corrections are resolved with aggregations, which hold one row of state per key. They aggregate
partially before the shuffle, or skip the shuffle if the input is already partitioned by a subset of the keys.
However many times a line was delivered, each series returned by this module has at most one row per calendar day.
All downstream windows and per-series groupings rely on this guarantee.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from tapcast.domain import MEASURES, SITE_COLUMNS, STAT_COLUMNS
from tapcast.functions.dates import date_from_day_of_year, parse_date
from tapcast.functions.keys import (
    SCENARIO_RESULT_PATTERN,
    key_matches,
    extract_key_part,
)
from tapcast.functions.text import nan_to_null
from tapcast.operators.columns import with_non_null_column
from tapcast.operators.slots import unpivot_sites

_READING_COLUMNS = (*MEASURES, *STAT_COLUMNS)


def with_valid_date(df: DataFrame) -> DataFrame:
    """Replace `date_text` with a parsed `date` column, dropping rows with invalid dates."""
    return with_non_null_column(df, "date", parse_date("date_text")).drop("date_text")


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows with the same key are exact duplicates.

    Uses `max`, which needs half the aggregation state of `dropDuplicates`.
    """
    max_exprs = [
        expr(f"max({name}) AS {name}") for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*max_exprs)


def keep_last_line_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `line_no` per key. Its values override earlier ones even when null."""
    return df.groupBy(*keys).agg(
        F.max("line_no").alias("line_no"),
        *[expr(f"max_by({name}, line_no) AS {name}") for name in value_cols],
    )


def upload_days(climate_days_df: DataFrame) -> DataFrame:
    """Return one row per upload and date, in raw units."""
    keys = ["upload_id", "area_id", "date"]
    return replace_nan_with_null(
        keep_last_line_per_key(
            with_valid_date(climate_days_df), keys, ["day_of_year", *_READING_COLUMNS]
        )
    )


def replicate_days(
    scenario_days_df: DataFrame, series_keys: Sequence[str] = ("scenario", "replicate")
) -> DataFrame:
    """Return one row per replicate (identified by `series_keys`) and valid date, in raw units."""
    days_df = with_non_null_column(
        scenario_days_df, "date", date_from_day_of_year("year_no", "day_of_year")
    )
    return replace_nan_with_null(
        deduplicate(days_df.drop("year_no"), [*series_keys, "date"])
    )


def site_days(training_days_df: DataFrame) -> DataFrame:
    """Deduplicate the training data to one row per site and date."""
    return deduplicate(training_days_df, ["site_id", "obs_date"])


def demand_sheets(observed_demand_df: DataFrame) -> DataFrame:
    """Return one row per area and date, with a demand column per slot."""
    return keep_last_line_per_key(
        with_valid_date(observed_demand_df), ["area_id", "date"], SITE_COLUMNS
    )


def site_demand(observed_demand_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return one row per site and date with a metered `demand`."""
    return unpivot_sites(demand_sheets(observed_demand_df), sites_df, "demand")


def restriction_levels(restrictions_df: DataFrame) -> DataFrame:
    """Return the maximum level for each date in the restriction calendar."""
    return (
        with_valid_date(restrictions_df)
        .groupBy("date")
        .agg(F.max("restriction_level").alias("restriction_level"))
    )


def get_max_predictions(
    stored_predictions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximum stored prediction and restriction level per key and date."""
    max_exprs = [
        F.max(name).alias(name) for name in ("prediction", "restriction_level")
    ]
    return with_valid_date(stored_predictions_df).groupBy(*keys, "date").agg(*max_exprs)


def build_site_profiles(sites_df: DataFrame, month_factors_df: DataFrame) -> DataFrame:
    """Add an array of twelve monthly `factors` to each site, so a single join provides all site attributes."""
    month_exprs = [
        expr(f"max(cm) FILTER (WHERE month_no = {month})") for month in range(1, 13)
    ]
    factors_df = month_factors_df.groupBy("site_id").agg(
        array(*month_exprs).alias("factors")
    )
    return sites_df.join(factors_df, "site_id", "left")


def consolidated_scenarios(bucket_objects_df: DataFrame) -> DataFrame:
    """Return the scenarios that have a result in the object store."""
    results_df = bucket_objects_df.filter(key_matches(SCENARIO_RESULT_PATTERN))
    return results_df.select(
        extract_key_part(SCENARIO_RESULT_PATTERN).alias("scenario")
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in the reading columns."""
    return df.withColumns(
        {name: nan_to_null(name) for name in df.columns if name in _READING_COLUMNS}
    )
