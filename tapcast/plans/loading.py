"""Jobs that load the input tables from raw delivered files.

When `output_dir` is the data folder, each job writes to the table that downstream jobs read. Reloading an upload,
area, site or scenario overwrites all its rows. Rejected input is recorded with a reason under `set_aside`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, isnull, lit, struct, when

from tapcast.domain import MEASURES, NUMERIC_COLUMNS, STAT_COLUMNS
from tapcast.functions.keys import (
    SCENARIO_VERSION_PATTERN,
    extract_key_part,
    site_label,
)
from tapcast.operators.layout import join_lookup, repartition_by_keys
from tapcast.operators.scenarios import in_bundles
from tapcast.operators.slots import map_slot_positions, find_unmatched_labels
from tapcast.sources import sheets
from tapcast.sources.scenario_files import ScenarioFiles
from tapcast.sources.sinks import overwrite_datasets, overwrite_and_read_datasets
from tapcast.sources.site_files import parse_training_days, training_files
from tapcast.sources.tables import Tables
from tapcast.sources.workspace import resolve_output_folder, stage


def scenario_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load scenario files into `scenario_days`, mapping each site's baseline to its slot column.

    Files are read from `files_dir` if set, otherwise from the object store and `scenario_lines`. For each scenario,
    the highest version with a registered site and a valid line is loaded: `a.v10.csv` takes precedence over
    `a.v2.csv`, followed by unversioned files. Ties are broken by file name, descending. Other files, unmatched
    labels and invalid lines are recorded as rejects.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    tables = Tables(spark, data_dir)
    source = (
        ScenarioFiles.in_folder(spark, files_dir)
        if files_dir
        else ScenarioFiles.in_tables(tables)
    ).staged()
    files_df = stage(_validate_file_versions(source, tables["sites"]))
    selected_df = files_df.filter("reason IS NULL")
    positions_df = selected_df.select("object_key", "area_id", "places")

    unmatched_labels_df = find_unmatched_labels(
        source.labels().join(selected_df, "object_key"), tables["sites"], "stat_no"
    )
    invalid_lines_df = join_lookup(
        source.unusable_lines().distinct(), positions_df, ["object_key"], "semi"
    )
    rejects_df = (
        files_df.filter("reason IS NOT NULL")
        .selectExpr("scenario", "object_key", "'file' AS part", "reason")
        .union(
            unmatched_labels_df.selectExpr(
                "scenario", "object_key", "'baseline: ' || site_label", "reason"
            )
        )
        .union(
            invalid_lines_df.selectExpr(
                "scenario",
                "object_key",
                "concat('line ', string(line_no), ': ', line)",
                "problem",
            )
        )
    )
    overwrite_datasets(
        rejects_df, f"{output_folder}/set_aside/scenario_files", ["scenario"], files_df
    )

    daily_df = in_bundles(
        join_lookup(source.days(), positions_df, ["object_key"], "inner")
    ).selectExpr(
        *(
            "scenario",
            "area_id",
            "replicate",
            "day_of_year",
            "year(date) AS year_no",
            *MEASURES,
        ),
        *[f"stats[places[{i}]] AS {name}" for i, name in enumerate(STAT_COLUMNS)],
    )
    return overwrite_and_read_datasets(
        daily_df, f"{output_folder}/scenario_days.parquet", ["scenario"], selected_df
    )


def training_table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load training files from the object store into `training_days`, matching registered sites by file name.

    Rows are deduplicated by site and date, preferring the shallowest file path, so archived files only fill gaps.
    """
    tables = Tables(spark, data_dir)
    sites_df = tables["sites"].select(
        "site_id", site_label("site_name").alias("site_label")
    )
    parsed_df = parse_training_days(training_files(tables["bucket_objects"])).join(
        sites_df, "site_label"
    )
    record_struct = f"struct({', '.join(NUMERIC_COLUMNS)}, try_cast(restriction_level AS int) AS restriction_level, demand)"
    preferred_record = expr(
        f"min_by({record_struct}, struct(size(split(object_key, '/')), object_key)) AS day"
    )
    daily_df = (
        parsed_df.groupBy("site_id", col("date").alias("obs_date"))
        .agg(preferred_record)
        .select("site_id", "obs_date", "day.*")
    )
    path = f"{resolve_output_folder(spark, output_dir)}/training_days.parquet"
    return overwrite_and_read_datasets(
        repartition_by_keys(daily_df, ["site_id"]), path, ["site_id"], parsed_df
    )


def climate_sheet_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered `uploads/*.csv`, whose baseline columns are named after the sites, into `climate_days`.

    All data lines are kept, including duplicates and invalid dates, because downstream jobs handle them.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    reader = _read_sheets(
        Tables(spark, data_dir),
        sheets.CLIMATE,
        f"{output_folder}/set_aside/climate_sheets",
    )
    uploads_df = reader.files.withColumnRenamed("file_id", "upload_id")
    return overwrite_and_read_datasets(
        sheets.to_climate_days(reader),
        f"{output_folder}/climate_days.parquet",
        ["upload_id"],
        uploads_df,
    )


def demand_sheet_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each area's latest valid `observed/*.csv` (a date column plus one per site) into `observed_demand`."""
    output_folder = resolve_output_folder(spark, output_dir)
    reader = _read_sheets(
        Tables(spark, data_dir),
        sheets.DEMAND,
        f"{output_folder}/set_aside/demand_sheets",
    )
    return overwrite_and_read_datasets(
        sheets.to_observed_demand(reader),
        f"{output_folder}/observed_demand.parquet",
        ["area_id"],
        reader.accepted,
    )


def factor_sheet_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each area's latest valid `cm.csv` (a month column plus one per site) into `month_factors`.

    This overwrites the factors for every site in the area, including sites with no column in the sheet.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    tables = Tables(spark, data_dir)
    reader = _read_sheets(
        tables, sheets.FACTORS, f"{output_folder}/set_aside/factor_sheets"
    )
    factors_df = repartition_by_keys(
        sheets.to_month_factors(reader, tables["sites"]), ["site_id"]
    )
    affected_sites_df = tables["sites"].join(reader.accepted, "area_id", "semi")
    return overwrite_and_read_datasets(
        factors_df,
        f"{output_folder}/month_factors.parquet",
        ["site_id"],
        affected_sites_df,
    )


def _read_sheets(
    tables: Tables, kind: sheets.SheetSpec, rejects_path: str
) -> sheets.SheetReader:
    reader = sheets.SheetReader(tables["delivered_files"], tables["sites"], kind)
    overwrite_datasets(
        repartition_by_keys(reader.set_aside(), ["file_id"]),
        rejects_path,
        ["file_id"],
        reader.files,
    )
    return reader


def _validate_file_versions(found: ScenarioFiles, sites: DataFrame) -> DataFrame:
    """Return each file's `area_id`, slot positions (`places`) and rejection `reason` (null for files to load)."""
    files_with_data_df = (
        found.data_lines.filter("problem IS NULL")
        .select("object_key", lit(True).alias("has_days"))
        .distinct()
    )
    files_df = found.files.select("object_key", "scenario").join(
        files_with_data_df, "object_key", "left"
    )
    files_df = files_df.join(
        map_slot_positions(found.labels(), sites, "stat_no"), "object_key", "left"
    )
    invalid_reason = when(isnull("has_days"), "no usable line").when(
        isnull("area_id"), "no baseline of a registered site"
    )
    version = struct(
        extract_key_part(SCENARIO_VERSION_PATTERN)
        .try_cast("decimal(38)")
        .alias("number"),
        "object_key",
    )
    versioned_df = files_df.withColumn(
        "edition", when(invalid_reason.isNull(), version)
    )
    latest_key = expr("max(edition) OVER (PARTITION BY scenario)")["object_key"]
    superseded_reason = when(
        latest_key != col("object_key"), concat(lit("superseded by "), latest_key)
    )
    return versioned_df.select(
        "object_key",
        "scenario",
        "area_id",
        "places",
        coalesce(invalid_reason, superseded_reason).alias("reason"),
    )
