"""Input tables and their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit, shiftrightunsigned, substr, xxhash64
from pyspark.sql.streaming import DataStreamReader

from tapcast.domain import MEASURES, SITE_COLUMNS, STAT_COLUMNS
from tapcast.sources.workspace import exists, create_empty_df, qualify_path


def _double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "sites": "site_id bigint, area_id bigint, slot int, site_name string, "
    + _double_columns_ddl(f"x{number}" for number in range(1, 9)),
    "month_factors": "site_id bigint, month_no int, cm double",
    "climate_days": "upload_id bigint, line_no bigint, area_id bigint, file_key string, "
    f"uploaded_at timestamp, date_text string, day_of_year int, {_double_columns_ddl(MEASURES + STAT_COLUMNS)}",
    "scenario_days": "scenario string, area_id bigint, replicate bigint, day_of_year int, year_no int, "
    + _double_columns_ddl(MEASURES + STAT_COLUMNS),
    "observed_demand": f"area_id bigint, line_no bigint, date_text string, {_double_columns_ddl(SITE_COLUMNS)}",
    "training_days": f"site_id bigint, obs_date date, {_double_columns_ddl(MEASURES)}, stat double, "
    "restriction_level int, demand double",
    "stored_predictions": "site_id bigint, period_name string, date_text string, prediction double, "
    "restriction_level int",
    "study_results": "site_id bigint, study string, learner string, entry_name string, "
    "rmse double, mae double, r2 double, score double",
    "bucket_objects": "object_key string, modified_at timestamp, body_text string",
    "delivered_files": "file_id bigint, object_key string, modified_at timestamp, body_text string",
    "scenario_lines": "object_key string, line_no bigint, line_text string",
    "restrictions": "date_text string, restriction_level int",
    "holidays": "holiday_date date, holiday_name string",
    "feature_groups": "feature string, step_no int, feature_group string",
}

# Outputs of earlier models, and scenario files stored one row per line. These are read as empty if missing.
OPTIONAL_TABLES = ("stored_predictions", "study_results", "scenario_lines")
OBJECT_STORES = ("bucket_objects", "delivered_files")

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class Tables:
    """Load tables from a data directory, where each is a file or folder named `<table>.parquet` or `<table>.csv`.

    A table in `OBJECT_STORES` can also be a folder of raw files, named after the table.
    Keyword arguments override individual table locations: `Tables(spark, folder, climate_days="new/lines.csv")`.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **locations: str | None):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._locations = {
            name: str(path).rstrip("/") for name, path in locations.items() if path
        }

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self._load(self.spark.read, name, self._locate(name))
        except FileNotFoundError:
            if name not in OPTIONAL_TABLES or not exists(self.spark, self._data_dir):
                raise
            return create_empty_df(self.spark, SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up added files regardless of their age."""
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        parent, separator, basename = self._locate(name).rpartition("/")
        return self._load(reader, name, f"{parent}{separator}{{{basename}}}")

    def _locate(self, name: str) -> str:
        if name not in self._locations:
            candidate_paths = [
                f"{self._data_dir}/{name}{extension}"
                for extension in (".parquet", ".csv", "")
            ]
            location = next(
                (path for path in candidate_paths if exists(self.spark, path)), None
            )
            if location is None:
                raise FileNotFoundError(
                    f"There is no table {name} in {self._data_dir}."
                )
            self._locations[name] = location
        return self._locations[name]

    def _load(
        self, reader: DataFrameReader | DataStreamReader, name: str, pattern: str
    ) -> DataFrame:
        location = self._locate(name)
        if location.endswith(".csv"):
            # Validate the header against the schema, so reordered columns fail instead of being misread.
            return reader.load(
                pattern,
                "csv",
                SCHEMAS[name],
                header=True,
                enforceSchema=False,
                escape='"',
            )
        if location.endswith(".parquet") or name not in OBJECT_STORES:
            return reader.load(pattern, "parquet", SCHEMAS[name])
        # The object key depends only on file metadata, so filters on it prune files before they are read.
        url = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
        files = reader.load(
            pattern, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
        ).select(
            substr(url, lit(len(qualify_path(self.spark, location)) + 2)).alias(
                "object_key"
            ),
            col("modificationTime").alias("modified_at"),
            col("content").cast("string").alias("body_text"),
        )
        return with_file_id(files) if name == "delivered_files" else files


def with_file_id(objects: DataFrame) -> DataFrame:
    """Add a `file_id` for each file version, unless the column already exists."""
    if "file_id" in objects.columns:
        return objects
    return objects.select(
        shiftrightunsigned(xxhash64("object_key", "modified_at"), 1).alias("file_id"),
        "*",
    )
