"""Feature engineering: 31 features shared by an area's sites, 5 per site and 14 additional lags for studies."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, get, lit

from tapcast.domain import (
    CLIMATE_LAGS,
    MEASURES,
    RAIN_SUMS,
    RAW_UNIT_FACTORS,
    STAT_COLUMNS,
)
from tapcast.functions.dates import calendar_features, cosine_encode
from tapcast.functions.weather import rain_response, temperature_response
from tapcast.operators.columns import with_sql_columns
from tapcast.operators.series import Series, with_decayed_sums, with_padded_lags
from tapcast.operators.slots import get_slot_value

UPLOAD_SERIES = Series(("upload_id",))
SITE_SERIES = Series(("site_id",), "obs_date")

# Scenario sizes can be arbitrarily skewed, so work is never partitioned by scenario alone. Replicates are
# processed in bundles, which bounds task size without writing one file per replicate.
REPLICATES_PER_BUNDLE = 8
BUNDLE_KEYS = ("scenario", "bundle")
REPLICATE_SERIES = Series((*BUNDLE_KEYS, "replicate"))

# Daily decay factor of the antecedent precipitation index (API), and daily outflow rate of the linear reservoir.
API_DECAY = 0.8
STORAGE_OUTFLOW = 0.2

RAIN_RESPONSE_ROWS = 3


def with_bundle(df: DataFrame) -> DataFrame:
    """Add a `bundle` ID that groups consecutive replicates."""
    return df.withColumn("bundle", expr(f"replicate div {REPLICATES_PER_BUNDLE}"))


def rescale_units(daily_df: DataFrame) -> DataFrame:
    """Convert the measures from raw units to millimetres."""
    return daily_df.withColumns(
        {name: col(name) / factor for name, factor in RAW_UNIT_FACTORS.items()}
    )


def with_wetness(
    daily_df: DataFrame,
    series: Series,
    rain_col: str,
    decay: float = API_DECAY,
    outflow: float = STORAGE_OUTFLOW,
) -> DataFrame:
    """Add the antecedent precipitation index `api` and linear reservoir `storage`. Rain must have no missing values."""
    retention = math.exp(-outflow)
    decayed_sums = {
        "api": (decay, rain_col),
        "storage": (retention, f"{rain_col} * {(1 - retention) / outflow}D"),
    }
    return with_decayed_sums(daily_df, series, decayed_sums)


def recent_rain_sql(series: Series) -> str:
    """Return SQL for the rain response curve's input: a short trailing mean, or 0 if the window is incomplete."""
    return f"coalesce({series.trailing_mean('kerburnrain', RAIN_RESPONSE_ROWS)}, 0)"


def lag_columns_sql(
    series: Series, lags: Mapping[str, tuple[str, int]]
) -> dict[str, str]:
    """Return SQL for each lag feature. `lags` maps the output name to (source column, row offset)."""
    return {
        name: series.padded_lag(source_col, offset)
        for name, (source_col, offset) in lags.items()
    }


def with_climate_features(
    daily_df: DataFrame,
    series: Series,
    holidays_df: DataFrame,
    lags: Mapping[str, tuple[str, int]] = CLIMATE_LAGS,
) -> DataFrame:
    """Add the 31 shared features and `rain_mean3` to daily data in model units.

    Rain sums are computed before nulls are imputed with series means, and all other features afterwards. A series
    with an entirely null measure cannot be imputed and is dropped. Additional `lags` need no extra pass.
    """
    rain_sums = {
        name: series.prior_sum("aquifer", window_size)
        for name, window_size in RAIN_SUMS.items()
    }
    wetness_df = with_wetness(
        with_sql_columns(daily_df, rain_sums | series.mean_filled(*MEASURES)),
        series,
        "aquifer",
    )
    window_exprs = series.mean_filled(*RAIN_SUMS) | {
        "rain_mean3": recent_rain_sql(series)
    }
    # This only drops entire series. Filtering earlier would split one pass over the rows into two.
    df = with_padded_lags(
        wetness_df.dropna(subset=MEASURES), series, lags, window_exprs
    )
    df = df.withColumns(
        calendar_features(series.order) | {"ancyc": cosine_encode(col("day_of_year"))}
    )
    flags_df = holidays_df.select(
        col("holiday_date").alias(series.order), lit(1).alias("is_holiday")
    )
    return with_calendar_value(df, flags_df.distinct(), series.order, "is_holiday")


def with_calendar_value(
    daily_df: DataFrame, calendar_df: DataFrame, date_col: str, value_col: str
) -> DataFrame:
    """Left join `value_col` from a calendar table, defaulting to 0 for dates with no value.

    The calendar must have one row per date, which limits the broadcast to 36,525 rows per century.
    """
    return daily_df.join(broadcast(calendar_df), date_col, "left").fillna(
        {value_col: 0}
    )


def with_site_response(df: DataFrame) -> DataFrame:
    """Add `ftemp`, `fprecp` and `cm` to daily rows already joined with their site profile."""
    return df.withColumns(
        {
            "ftemp": temperature_response(*map(col, ("tmax", "x1", "x2", "x3", "x4"))),
            "fprecp": rain_response(*map(col, ("rain_mean3", "x7", "x8"))),
            "cm": get("factors", col("month") - 1),
        }
    )


def with_site_baseline(df: DataFrame) -> DataFrame:
    """Add `stat`, taken from the area baseline column that matches the row's `slot`."""
    return df.withColumn("stat", get_slot_value(STAT_COLUMNS))
