"""Write results as partitioned datasets, one folder per key. A rerun overwrites only the partitions it processes."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StringType, StructType

from tapcast.functions.keys import sanitize_folder_name
from tapcast.functions.text import format_csv_row
from tapcast.operators.layout import repartition_by_keys
from tapcast.sources import mounted
from tapcast.sources.workspace import exists, move, create_empty_df

# Parquet allocates a page-sized buffer for every page, and flushes a page of doubles at about this size anyway.
PAGE_BYTES = 128 * 1024

# Writer options for tables that are much larger than their input. Version 2 pages delta-encode dates.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_datasets(
    rows: DataFrame, path: str, by: Sequence[str], **options: str
) -> None:
    """Write `rows` as Parquet partitioned by `by`, without a shuffle. `options` are passed to the writer."""
    output_df, partition_columns = _with_partition_columns(rows, by)
    _build_overwrite_writer(output_df, path, partition_columns).option(
        "parquet.page.size", PAGE_BYTES
    ).options(**options).parquet(path)


def write_small_datasets(rows: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write like `write_datasets`, optimized for small partitions where file creation dominates the cost."""
    if local_path := mounted.resolve_new_local_path(rows.sparkSession, path):
        output_df, partition_columns = _with_partition_columns(rows, by)
        mounted.write_parquet(output_df, local_path, partition_columns)
    else:
        write_datasets(rows, path, by)


def write_site_datasets(rows: DataFrame, path: str) -> None:
    """Write one Parquet file per site."""
    # Hash the key: after a window by site, Spark would optimize away a shuffle on the plain key and write in one task.
    write_small_datasets(
        repartition_by_keys(rows, [xxhash64("site_id")]), path, ["site_id"]
    )


def write_table(rows: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Call `write_datasets` and read back the full table at `path`, so that `rows` is computed only once."""
    write_datasets(rows, path, by)
    return read_table(rows.sparkSession, path, rows.schema)


def write_site_table(rows: DataFrame, path: str) -> DataFrame:
    """Call `write_site_datasets` and read back the full table at `path`."""
    write_site_datasets(rows, path)
    return read_table(rows.sparkSession, path, rows.schema)


def overwrite_partitions(
    path: str, processed_keys: DataFrame, write_fn: Callable[[str], None]
) -> list[str]:
    """Overwrite the partitions of `path` listed in `processed_keys` with the output that `write_fn` stages.

    `processed_keys` has one column, the top-level partition key used by `write_fn`. Each partition is swapped in
    with a single rename, including its subpartitions, and a key with no new rows ends up empty. Nothing is deleted:
    previous versions are archived in `_replaced` next to `path`. Returns the paths that contain this run's rows.
    """
    spark = processed_keys.sparkSession
    if not exists(spark, path):
        write_fn(path)
        return [path]
    parent, _, table_name = path.rpartition("/")
    version = f"{table_name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{parent}/_incoming/{version}"
    written_paths = []
    partitions = _get_partition_paths(processed_keys)
    write_fn(staging_path)
    for partition in partitions:
        if exists(spark, f"{path}/{partition}"):
            move(
                spark,
                f"{path}/{partition}",
                f"{parent}/_replaced/{version}/{partition}",
            )
        if exists(spark, f"{staging_path}/{partition}"):
            move(spark, f"{staging_path}/{partition}", f"{path}/{partition}")
            written_paths.append(f"{path}/{partition}")
    return written_paths


def overwrite_datasets(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    processed_keys: DataFrame,
    **options: str,
) -> list[str]:
    """Run `write_datasets` via `overwrite_partitions` for every value of `by[0]` in `processed_keys`."""
    return overwrite_partitions(
        path,
        processed_keys.select(by[0]),
        lambda folder: write_datasets(rows, folder, by, **options),
    )


def overwrite_and_read_datasets(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    processed_keys: DataFrame,
    **options: str,
) -> DataFrame:
    """Call `overwrite_datasets` and read back this run's rows without listing the other partitions."""
    return _read_folders(
        rows.sparkSession,
        path,
        rows.schema,
        overwrite_datasets(rows, path, by, processed_keys, **options),
    )


def overwrite_small_datasets(
    rows: DataFrame, path: str, by: Sequence[str], processed_keys: DataFrame
) -> list[str]:
    """Overwrite partitions like `overwrite_datasets`, using `write_small_datasets`."""
    return overwrite_partitions(
        path,
        processed_keys.select(by[0]),
        lambda folder: write_small_datasets(rows, folder, by),
    )


def overwrite_and_read_small_datasets(
    rows: DataFrame, path: str, by: Sequence[str], processed_keys: DataFrame
) -> DataFrame:
    """Call `overwrite_small_datasets` and read back this run's rows without listing the other partitions."""
    return _read_folders(
        rows.sparkSession,
        path,
        rows.schema,
        overwrite_small_datasets(rows, path, by, processed_keys),
    )


def read_partitions(
    path: str, schema: StructType | str, partition_keys: DataFrame
) -> DataFrame:
    """Read the partitions listed in `partition_keys`, whose columns must be the table's leading partition keys.

    Only those partitions are listed, so the cost does not grow with the table.
    """
    spark = partition_keys.sparkSession
    folders = (
        [f"{path}/{folder}" for folder in _get_partition_paths(partition_keys)]
        if exists(spark, path)
        else []
    )
    return _read_folders(
        spark, path, schema, [folder for folder in folders if exists(spark, folder)]
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the table that `write_table` stored at `path`, or return an empty DataFrame if it does not exist yet."""
    return _read_folders(spark, path, schema, [path] if exists(spark, path) else [])


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit partition discovery in the block to a few tasks per core, unless the session has its own setting.

    By default Spark launches one task per folder, up to 10,000, and the task overhead far exceeds the listing time.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None):
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def write_csv(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    **options: str | int,
) -> None:
    """Write `columns` (default: all except `by`) as partitioned CSV with headers, sorting each file by `order`.

    Each output partition gets one file per DataFrame partition with rows for it. `options` are passed to the writer.
    """
    columns = columns or [name for name in rows.columns if name not in by]
    output_df, partition_columns = _with_partition_columns(rows, by)
    sorted_df = output_df.sortWithinPartitions(*partition_columns, *order).selectExpr(
        *partition_columns, *columns
    )
    _build_overwrite_writer(sorted_df, path, partition_columns).options(
        header=True, escape='"'
    ).options(**options).csv(path)


def write_unquoted_csv(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    order: Sequence[str],
    date_format: str,
) -> None:
    """Write like `write_csv`, optimized for many small files of numbers, dates and booleans, which need no quoting."""
    local_path = mounted.resolve_new_local_path(rows.sparkSession, path)
    if not local_path:
        write_csv(rows, path, by, order, dateFormat=date_format)
        return
    dtypes = dict(rows.drop(*by).dtypes)
    cell_exprs = [
        f"date_format({name}, '{date_format}')" if dtype == "date" else name
        for name, dtype in dtypes.items()
    ]
    output_df, partition_columns = _with_partition_columns(
        rows.withColumn("text", format_csv_row(cell_exprs)), by
    )
    mounted.write_lines(
        output_df, local_path, partition_columns, order, heading=",".join(dtypes) + "\n"
    )


def write_csv_lines(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    order: Sequence[str],
    rows_per_file: int | None = None,
    compressed: bool = False,
) -> None:
    """Write like `write_csv`, using preformatted lines from the `text` column. Lines must not contain tabs.

    With `compressed`, files are gzipped and end in `.csv.gz`.
    """
    if local_path := mounted.resolve_new_local_path(rows.sparkSession, path):
        output_df, partition_columns = _with_partition_columns(rows, by)
        mounted.write_lines(
            output_df, local_path, partition_columns, order, rows_per_file, compressed
        )
        return
    options = {
        "maxRecordsPerFile": rows_per_file or 0,
        "compression": "gzip" if compressed else "none",
    }
    # Use a delimiter that never occurs in the data, so each line is written unchanged as a single field.
    write_csv(
        rows,
        path,
        by,
        order,
        ["text"],
        header=False,
        sep="\t",
        escapeQuotes=False,
        **options,
    )


def write_csv_report(rows: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a sorted CSV report with headers to today's `run_date` partition, preserving earlier dates."""
    write_csv(
        rows.repartitionByRange(*order).withColumn("run_date", lit(date.today())),
        path,
        ["run_date"],
        order,
    )


def _build_overwrite_writer(
    rows: DataFrame, path: str, folders: Sequence[str]
) -> DataFrameWriter:
    """Build a writer that uses dynamic partition overwrite only if the table exists, as it costs a rename per partition."""
    writer = rows.write.partitionBy(*folders)
    if exists(rows.sparkSession, path):
        return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer


def _read_folders(
    spark: SparkSession, path: str, schema: StructType | str, folders: Sequence[str]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not folders:
        return create_empty_df(spark, schema)
    with few_listing_tasks(spark):
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*folders)
            .selectExpr(*schema.names)
        )


def _get_partition_paths(partition_keys: DataFrame) -> list[str]:
    """Collect the relative partition path of each distinct key. The result is no larger than a listing of those paths."""
    partitions_df, partition_columns = _with_partition_columns(
        partition_keys.distinct(), partition_keys.columns
    )
    return [
        "/".join(map("{}={}".format, partition_columns, key))
        for key in partitions_df.select(*partition_columns).collect()
    ]


def _with_partition_columns(
    rows: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a sanitized partition column for each string key, which may not be path-safe. The original stays in the files."""
    sanitized_columns = {
        key: f"{key}_folder"
        for key in by
        if isinstance(rows.schema[key].dataType, StringType)
    }
    output_df = rows.withColumns(
        {
            name: sanitize_folder_name(col(key))
            for key, name in sanitized_columns.items()
        }
    )
    return output_df, [sanitized_columns.get(key, key) for key in by]
