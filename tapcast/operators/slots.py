"""Pivoting between long format (one row per site) and wide format (one column per site)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tapcast.domain import PERIODS, SITE_COLUMNS, SLOTS
from tapcast.functions.keys import site_label


def get_slot_value(columns: Sequence[str]) -> Column:
    """Select the value for the row's `slot` from the ten per-slot `columns`."""
    return expr(
        f"CASE slot {' '.join(f'WHEN {slot} THEN {name}' for slot, name in zip(SLOTS, columns))} END"
    )


def map_slot_positions(
    labels: DataFrame, sites: DataFrame, position_col: str, file_col: str = "object_key"
) -> DataFrame:
    """Return each file's `area_id` and `places`, the first position of the `site_label` for each of the ten slots.

    A file is assigned to the area with the most matching sites, with ties going to the lowest `area_id`. Files that
    match no site are dropped. Use `find_unmatched_labels` to get the remaining labels.
    """
    positions_sql = ", ".join(
        f"min({position_col}) FILTER (WHERE slot = {slot})" for slot in SLOTS
    )
    candidates = (
        labels.join(_build_site_lookup(sites), "site_label")
        .groupBy(file_col, "area_id")
        .agg(expr(f"array({positions_sql}) places"))
    )
    best_matches = candidates.groupBy(file_col).agg(
        expr("min(struct(-size(array_compact(places)), area_id, places)) AS best")
    )
    return best_matches.select(file_col, "best.area_id", "best.places")


def find_unmatched_labels(
    labels: DataFrame, sites: DataFrame, position_col: str
) -> DataFrame:
    """Return the labels not mapped to a slot, with a `reason`. `labels` must include each file's `places`."""
    known_labels = (
        _build_site_lookup(sites)
        .select("site_label", lit(True).alias("is_site"))
        .distinct()
    )
    unmatched = labels.filter(
        f"NOT coalesce(array_contains(places, {position_col}), false)"
    ).join(known_labels, "site_label", "left")
    return unmatched.withColumn(
        "reason", expr("if(is_site, 'site of another area', 'no such site')")
    )


def unpivot_sites(wide_df: DataFrame, sites: DataFrame, value_col: str) -> DataFrame:
    """Unpivot to one row per non-null value of a registered site, with columns `site_id` and `value_col`."""
    joined = wide_df.join(sites.select("area_id", "slot", "site_id"), "area_id")
    return (
        joined.withColumn(value_col, get_slot_value(SITE_COLUMNS))
        .dropna(subset=value_col)
        .drop("slot", *SITE_COLUMNS)
    )


def pivot_sites(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot to one row per key, with the `prediction` of each `slot` in the column `site_<slot>`."""
    columns = [
        expr(f"max(prediction) FILTER (WHERE slot = {slot}) AS site_{slot}")
        for slot in SLOTS
    ]
    return predictions.groupBy(*keys).agg(*columns)


def merge_period_predictions(predictions: DataFrame, sites: DataFrame) -> DataFrame:
    """Merge predictions from overlapping periods into one row per area and date, with a column per site.

    For each site and date, keep the non-null prediction from the latest period, breaking ties by highest value.
    """
    period = col("period_name")
    latest = coalesce(
        *[F.max(when(period == name, col("prediction"))) for name in reversed(PERIODS)]
    )
    daily = (
        predictions.filter(period.isin(*PERIODS))
        .groupBy("site_id", "date")
        .agg(latest.alias("prediction"))
    )
    return pivot_sites(daily.join(sites, "site_id"), ["area_id", "date"])


def _build_site_lookup(sites: DataFrame) -> DataFrame:
    return sites.select("area_id", "slot", site_label("site_name").alias("site_label"))
