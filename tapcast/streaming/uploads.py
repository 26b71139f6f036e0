"""Streaming jobs that update each area's scoring features and forecast as climate files arrive.

Missing values are imputed with means over a whole upload, so lines cannot be processed independently. Each
micro-batch instead stores its lines, validates the affected uploads, and rebuilds the areas whose latest valid
upload changed or received new lines. It reads only the partitions of those uploads and areas, so its cost does not
grow with the history. Every write overwrites the partition of its batch or area, so replaying a batch is idempotent.

The `source` of either job is `climate_days`, for files of typed lines, or one of the object stores, for raw
sheets. Without `poll_seconds`, a job processes the files that have arrived since its last run and then stops.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapcast.domain import INTEGER_FEATURES, SCORING_FEATURES, SITE_COLUMNS
from tapcast.functions.keys import CLIMATE_FILE_PATTERN, UPLOAD_PREFIX, key_matches
from tapcast.models.forecasting import RIDGE
from tapcast.operators.layout import repartition_by_keys
from tapcast.operators.slots import pivot_sites
from tapcast.operators.uploads import (
    validate_uploads,
    get_latest_lines,
    get_latest_valid_uploads,
)
from tapcast.plans.feature_tables import UPLOAD_COLUMNS, build_upload_table
from tapcast.plans.forecasts import saved_models, upload_predictions
from tapcast.sources.sheets import CLIMATE, SheetReader, to_climate_days
from tapcast.sources.sinks import read_partitions, read_table, write_small_datasets
from tapcast.sources.tables import OBJECT_STORES, SCHEMAS, Tables
from tapcast.sources.workspace import resolve_output_folder, stage
from tapcast.streaming.running import run_micro_batches

_CHECK_SCHEMA = "upload_id long, area_id long, uploaded_at timestamp, n_days long, problem string, fingerprint long"
_FORECAST_SCHEMA = "area_id bigint, upload_id bigint, date date, " + ", ".join(
    f"{c} double" for c in SITE_COLUMNS
)
_FEATURE_SCHEMA = (
    "area_id bigint, upload_id bigint, site_id bigint, date date, "
    + ", ".join(
        f"{name} {'int' if name in INTEGER_FEATURES else 'double'}"
        for name in SCORING_FEATURES
    )
    + ", demand double, is_observed boolean"
)


def upload_feature_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "climate_days",
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Rebuild an area's scoring features whenever a newer valid climate file arrives for it."""
    tables = Tables(spark, data_dir)

    def build_scoring_features(days_df: DataFrame) -> DataFrame:
        return build_upload_table(days_df, tables).selectExpr(
            "area_id", *UPLOAD_COLUMNS
        )

    publisher = AreaPublisher(
        tables,
        f"{resolve_output_folder(spark, output_dir)}/upload_features",
        build_scoring_features,
    )
    publisher.follow(source, files_per_batch, poll_seconds)
    return publisher.current(_FEATURE_SCHEMA)


def upload_forecast_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "climate_days",
    models_dir: str | None = None,
    learner: str = RIDGE,
    clamp: bool = False,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Overwrite an area's forecast (one column per site) whenever a newer valid climate file arrives."""
    folder = resolve_output_folder(spark, output_dir)
    tables = Tables(spark, data_dir)
    models = saved_models(tables, folder, models_dir, learner, clamp)

    def build_forecast(days_df: DataFrame) -> DataFrame:
        return pivot_sites(
            upload_predictions(days_df, tables, models),
            ["area_id", "upload_id", "date"],
        )

    publisher = AreaPublisher(tables, f"{folder}/upload_forecasts", build_forecast)
    publisher.follow(source, files_per_batch, poll_seconds)
    return publisher.current(_FORECAST_SCHEMA)


@dataclass(frozen=True)
class AreaPublisher:
    """Applies `get_latest_lines` and then `build` to each area's latest valid upload, and publishes the result.

    Under `folder`, `published` holds the output partitioned by area, and `lines` holds all ingested lines
    partitioned by upload. `checks` has one file per area with the current validation result of each of its uploads,
    including the reason for any failure.
    """

    tables: Tables
    folder: str
    build: Callable[[DataFrame], DataFrame]

    def follow(
        self,
        source: str,
        files_per_batch: int | None = None,
        poll_seconds: int | None = None,
    ) -> None:
        """Process the files that arrive under the upload prefix."""
        if source == "climate_days":
            is_upload = col("file_key").startswith(UPLOAD_PREFIX)
            process_batch = self._process_lines
        elif source in OBJECT_STORES:
            is_upload = key_matches(CLIMATE_FILE_PATTERN)
            process_batch = self._process_sheets
        else:
            raise ValueError(
                f"Unknown source {source!r}; use 'climate_days' or one of {OBJECT_STORES}."
            )
        uploads_df = self.tables.stream(source, files_per_batch).filter(is_upload)
        run_micro_batches(
            uploads_df.writeStream, process_batch, self.folder, poll_seconds
        )

    def current(self, schema: str) -> DataFrame:
        """Return the published rows. An area is excluded if late corrections have invalidated its only upload."""
        published_df = read_table(self.tables.spark, f"{self.folder}/published", schema)
        checks_df = read_table(
            self.tables.spark, f"{self.folder}/checks", _CHECK_SCHEMA
        )
        return published_df.join(
            get_latest_valid_uploads(checks_df), ["area_id", "upload_id"], "semi"
        )

    def _process_sheets(self, objects_df: DataFrame, batch_id: int) -> None:
        self._process_lines(
            to_climate_days(SheetReader(objects_df, self.tables["sites"], CLIMATE)),
            batch_id,
        )

    def _process_lines(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df.withColumn("batch_id", lit(batch_id))
        write_small_datasets(
            lines_df, f"{self.folder}/lines", ["upload_id", "batch_id"]
        )
        new_checks_df = stage(validate_uploads(self._days_of(batch_df)))
        previous_checks_df = read_partitions(
            f"{self.folder}/checks", _CHECK_SCHEMA, new_checks_df.select("area_id")
        )
        checks_df = stage(
            previous_checks_df.join(new_checks_df, "upload_id", "anti").unionByName(
                new_checks_df
            )
        )
        changed_df = get_latest_valid_uploads(checks_df).subtract(
            get_latest_valid_uploads(previous_checks_df)
        )
        write_small_datasets(
            self.build(stage(self._days_of(changed_df))),
            f"{self.folder}/published",
            ["area_id"],
        )
        # Write the validation results last, so that retrying a failed batch rebuilds the same areas.
        write_small_datasets(
            repartition_by_keys(checks_df, ["area_id"]),
            f"{self.folder}/checks",
            ["area_id"],
        )

    def _days_of(self, uploads_df: DataFrame) -> DataFrame:
        return get_latest_lines(
            read_partitions(
                f"{self.folder}/lines",
                SCHEMAS["climate_days"],
                uploads_df.select("upload_id"),
            )
        )
