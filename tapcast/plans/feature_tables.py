"""Feature tables shared by the scoring, streaming and study jobs. This module performs no writes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tapcast.domain import (
    CLIMATE_LAGS,
    SCORING_FEATURES,
    SITE_COLUMNS,
    STAT_COLUMNS,
    STUDY_LAGS,
    TRAINING_END,
)
from tapcast.operators import features
from tapcast.operators.columns import with_sql_columns
from tapcast.operators.features import REPLICATE_SERIES, SITE_SERIES, UPLOAD_SERIES
from tapcast.operators.layout import join_without_broadcast, repartition_by_keys
from tapcast.operators.scenarios import bundled_days, for_each_site
from tapcast.operators.series import Series
from tapcast.operators.slots import get_slot_value
from tapcast.sources import records
from tapcast.sources.tables import Tables

UPLOAD_COLUMNS = (
    "upload_id",
    "site_id",
    "date",
    *SCORING_FEATURES,
    "demand",
    "is_observed",
)


def load_site_profiles(tables: Tables) -> DataFrame:
    """Load the registered sites with their monthly factors."""
    return records.build_site_profiles(tables["sites"], tables["month_factors"])


def with_restriction_level(days: DataFrame, tables: Tables) -> DataFrame:
    """Add each date's `restriction_level`. Levels are not forward-filled: an unlisted date defaults to level 0."""
    levels = records.restriction_levels(tables["restrictions"])
    return features.with_calendar_value(days, levels, "date", "restriction_level")


def build_area_features(days: DataFrame, series: Series, tables: Tables) -> DataFrame:
    """Build area-level features from daily data in raw units. They are computed once for all of an area's sites."""
    baseline_columns = [name for name in STAT_COLUMNS if name in days.columns]
    days = with_sql_columns(
        features.rescale_units(days), series.mean_filled(*baseline_columns)
    )
    return with_restriction_level(
        features.with_climate_features(days, series, tables["holidays"]), tables
    )


def with_site_features(df: DataFrame) -> DataFrame:
    """Complete the 36 scoring features for `build_area_features` rows that are already joined to site profiles."""
    return features.with_site_response(features.with_site_baseline(df))


def build_upload_rows(
    days: DataFrame, tables: Tables, sites: DataFrame, cutoff_date: date = TRAINING_END
) -> DataFrame:
    """Build scoring rows from `get_latest_lines` output, per upload, site profile and day after `cutoff_date`.

    The date filter is applied after the window functions, because means and wetness depend on the full history.
    """
    days = repartition_by_keys(
        days.dropna(subset="date").drop("area_id", "uploaded_at"), ["upload_id"]
    )
    days = build_area_features(days, UPLOAD_SERIES, tables).filter(
        col("date") > cutoff_date
    )
    return with_site_features(join_without_broadcast(days, sites, ["upload_id"]))


def build_upload_table(
    days: DataFrame, tables: Tables, cutoff_date: date = TRAINING_END
) -> DataFrame:
    """Run `build_upload_rows` on staged `get_latest_lines` output for each area's sites, adding any metered demand.

    Demand is joined before the feature columns are added, to avoid shuffling the wide output rows.
    """
    metered_demand = (
        records.demand_sheets(tables["observed_demand"])
        .filter(col("date") > cutoff_date)
        .drop("line_no")
    )
    sites = (
        days.select("upload_id", "area_id")
        .distinct()
        .join(load_site_profiles(tables), "area_id")
    )
    feature_rows = build_upload_rows(
        days.join(metered_demand, ["area_id", "date"], "left"),
        tables,
        sites,
        cutoff_date,
    )
    site_demand = get_slot_value(SITE_COLUMNS)
    return feature_rows.withColumns(
        {
            "demand": coalesce(site_demand, lit(0.0)),
            "is_observed": site_demand.isNotNull(),
        }
    )


def build_replicate_features(scenario_days: DataFrame, tables: Tables) -> DataFrame:
    """Build area-level features for every scenario replicate, partitioned by bundle."""
    return build_area_features(bundled_days(scenario_days), REPLICATE_SERIES, tables)


def build_scenario_table(
    scenario_days: DataFrame, tables: Tables, profiles: DataFrame
) -> DataFrame:
    """Build scoring rows per scenario, replicate, day and site in `profiles`, retaining the profile columns."""
    return with_site_features(
        for_each_site(
            build_replicate_features(scenario_days, tables), scenario_days, profiles
        )
    )


def build_training_table(tables: Tables) -> DataFrame:
    """Build daily training rows for each registered site, with the scoring features, study lags and target."""
    days = repartition_by_keys(
        records.site_days(tables["training_days"]), ["site_id"]
    ).fillna({"restriction_level": 0})
    # Demand is forward-filled for the lag features, while the target keeps its nulls.
    input_exprs = {
        "day_of_year": "dayofyear(obs_date)",
        "target": "demand",
        "demand": SITE_SERIES.latest("demand"),
    }
    days = with_sql_columns(days, input_exprs | SITE_SERIES.mean_filled("stat"))
    days = features.with_climate_features(
        days, SITE_SERIES, tables["holidays"], CLIMATE_LAGS | STUDY_LAGS
    )
    feature_rows = features.with_site_response(
        join_without_broadcast(days, load_site_profiles(tables), ["site_id"])
    )
    return feature_rows.selectExpr(
        "site_id", "obs_date", *SCORING_FEATURES, *STUDY_LAGS, "target AS demand"
    )
