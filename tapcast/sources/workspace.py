"""Shared scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCOPED_FOLDERS: ContextVar[list[str]] = ContextVar("scoped_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    return _create_local_temp_folder()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared folder. It is deleted when its `scratch_scope` or the application exits."""
    folder = f"{shared_folder(spark)}/tapcast-{uuid.uuid4().hex}"
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    folders = []
    token = _SCOPED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for file_system, path in (_locate(spark, folder) for folder in folders):
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch folder."""
    return str(output_dir).rstrip("/") if output_dir else create_scratch_folder(spark)


def stage(df: DataFrame, **options: str) -> DataFrame:
    """Materialize `df` as a scratch table, which truncates its lineage and survives executor loss.

    `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at a local path or URL."""
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URL of a path, without percent-encoding."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within the same file system. `target` must not already exist."""
    (file_system, source_path), (_, target_path) = _locate(spark, source), _locate(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


@cache
def _create_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tapcast-')}"


def _locate(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
