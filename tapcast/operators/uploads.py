"""Deduplication and validation of uploaded climate files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from tapcast.domain import MEASURES, STAT_COLUMNS, TRAINING_END
from tapcast.functions.dates import parse_date
from tapcast.functions.stats import fingerprint
from tapcast.operators.columns import with_column_evaluated_once
from tapcast.sources.records import keep_last_line_per_key, replace_nan_with_null

UPLOAD_KEYS = ("upload_id", "area_id", "uploaded_at")


def get_latest_lines(climate_days: DataFrame) -> DataFrame:
    """Deduplicate to the last line per upload and `date`. An upload's undated lines collapse to one null-date row."""
    lines = with_column_evaluated_once(climate_days, "date", parse_date("date_text"))
    return replace_nan_with_null(
        keep_last_line_per_key(
            lines, [*UPLOAD_KEYS, "date"], ["day_of_year", *MEASURES, *STAT_COLUMNS]
        )
    )


def validate_uploads(days: DataFrame, cutoff_date: date = TRAINING_END) -> DataFrame:
    """Validate the output of `get_latest_lines`, returning one row per upload.

    `problem` is the reason the upload cannot be scored, or null if it is valid. `fingerprint` changes whenever any
    of the upload's rows changes.
    """
    has_date = col("date").isNotNull()
    missing_measures = concat_ws(
        ", ", *[when(~bool_or(has_date & isnotnull(name)), name) for name in MEASURES]
    )
    validation_error = (
        when(count("date") == 0, "no line has a usable date")
        .when(missing_measures != "", concat(lit("no values for "), missing_measures))
        .when(F.max("date") <= cutoff_date, f"no day after {cutoff_date}")
    )
    return days.groupBy(*UPLOAD_KEYS).agg(
        count("date").alias("n_days"),
        validation_error.alias("problem"),
        fingerprint(days.columns).alias("fingerprint"),
    )


def get_latest_valid_uploads(validation_results: DataFrame) -> DataFrame:
    """Return the `upload_id` and `fingerprint` of the latest valid upload for each area."""
    latest_upload = F.max(struct("uploaded_at", "upload_id", "fingerprint")).alias(
        "newest"
    )
    latest_by_area = (
        validation_results.filter(col("problem").isNull())
        .groupBy("area_id")
        .agg(latest_upload)
    )
    return latest_by_area.select("area_id", "newest.upload_id", "newest.fingerprint")
