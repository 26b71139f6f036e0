"""Jobs that ingest delivered files and manually maintained sheets into typed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, forall, lit

from tapcast.domain import MEASURES, TRAINING_END
from tapcast.functions.dates import parse_date, period_name
from tapcast.functions.keys import site_key, site_label
from tapcast.operators.features import rescale_units
from tapcast.operators.layout import repartition_by_keys
from tapcast.operators.scenarios import in_bundles
from tapcast.operators.uploads import (
    validate_uploads,
    get_latest_lines,
    get_latest_valid_uploads,
)
from tapcast.sources import records, site_files
from tapcast.sources.scenario_files import ScenarioFiles
from tapcast.sources.sinks import overwrite_datasets, overwrite_and_read_datasets
from tapcast.sources.tables import Tables
from tapcast.sources.workspace import resolve_output_folder, stage


def climate_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    climate_path: str | None = None,
) -> DataFrame:
    """Load uploaded climate lines as one row per upload and date, in model units.

    If set, `climate_path` points to CSV files with headers to read instead of the table in `data_dir`. Lines
    without a valid date are quarantined in `undated_lines`. Reloading an upload overwrites it.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    lines_df = Tables(spark, data_dir, climate_days=climate_path)["climate_days"]
    undated_df = lines_df.filter(parse_date("date_text").isNull()).dropDuplicates(
        ["upload_id", "line_no"]
    )
    overwrite_datasets(
        repartition_by_keys(undated_df, ["upload_id"]),
        f"{output_folder}/undated_lines",
        ["upload_id"],
        lines_df,
    )
    daily_df = rescale_units(records.upload_days(lines_df)).select(
        *("upload_id", "area_id", "line_no", "date", "day_of_year", *MEASURES),
        period_name(col("date")).alias("period_name"),
    )
    return overwrite_and_read_datasets(
        repartition_by_keys(daily_df, ["upload_id"]),
        f"{output_folder}/climate",
        ["upload_id"],
        lines_df,
    )


def upload_checks(
    spark: SparkSession, data_dir: str, after: date = TRAINING_END
) -> DataFrame:
    """Validate each upload for scoring, report any failure reason, and flag the latest valid upload per area."""
    checks_df = stage(
        validate_uploads(
            get_latest_lines(Tables(spark, data_dir)["climate_days"]), after
        )
    )
    current_df = get_latest_valid_uploads(checks_df).select(
        "upload_id", lit(True).alias("is_current")
    )
    return (
        checks_df.join(current_df, "upload_id", "left")
        .fillna({"is_current": False})
        .drop("uploaded_at", "fingerprint")
    )


def scenario_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse scenario files into one row per file, replicate, date and site label.

    Each file's preamble defines its schema. Lines with a wrong field count or an invalid date are quarantined
    in `unusable_lines`. Files are read from the object store, or from `files_dir`, where they may be of any size.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    source = ScenarioFiles.find(Tables(spark, data_dir), files_dir).staged()
    overwrite_datasets(
        source.unusable_lines(),
        f"{output_folder}/unusable_lines",
        ["scenario"],
        source.files,
    )
    parsed_df = in_bundles(source.per_label(source.days(), source.labels()))
    columns = (
        "object_key",
        "scenario",
        "replicate",
        "date",
        "site_label",
        "day_of_year",
        *MEASURES,
        "stat",
    )
    return overwrite_and_read_datasets(
        parsed_df.select(*columns),
        f"{output_folder}/scenario_rows",
        ["scenario"],
        source.files,
    )


def training_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all per-site training files into one typed table, keeping the last line per file and date."""
    files_df = site_files.training_files(Tables(spark, data_dir)["bucket_objects"])
    path = f"{resolve_output_folder(spark, output_dir)}/training_rows"
    return overwrite_and_read_datasets(
        site_files.parse_training_days(files_df), path, ["site_label"], files_df
    )


def coefficient_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the single-row response coefficient files, adding each site's label, key and a completeness flag."""
    coefficient_columns = list(site_files.COEFFICIENT_HEADERS)
    return site_files.parse_coefficient_files(
        Tables(spark, data_dir)["bucket_objects"]
    ).select(
        "site_name",
        site_label("site_name").alias("site_label"),
        site_key("site_name").alias("site_key"),
        *coefficient_columns,
        forall(array(*coefficient_columns), lambda value: value.isNotNull()).alias(
            "is_complete"
        ),
    )


def refitted_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a replacement for the `sites` table, updated with the coefficients from the delivered files.

    A site's coefficients are fitted jointly, so a site with an incomplete file keeps all its existing values.
    """
    tables = Tables(spark, data_dir)
    header_map = site_files.COEFFICIENT_HEADERS
    sites_df = tables["sites"]
    complete_df = site_files.parse_coefficient_files(tables["bucket_objects"]).dropna()
    updated_df = sites_df.join(complete_df, "site_name", "left").withColumns(
        {
            target_col: coalesce(source_col, target_col)
            for source_col, target_col in header_map.items()
        }
    )
    return updated_df.select(
        *sites_df.columns, col("c1").isNotNull().alias("is_refitted")
    )


def observed_demand_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide demand sheets into one row per site and day, with corrections applied."""
    tables = Tables(spark, data_dir)
    demand_df = records.site_demand(tables["observed_demand"], tables["sites"])
    return demand_df.select("site_id", "area_id", "date", "line_no", "demand")
