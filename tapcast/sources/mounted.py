"""Writers for new tables with many small files on a locally mounted file system.

Without its native library, Hadoop spawns a `chmod` process for every local directory, file and checksum file it
creates, which costs more than writing a few thousand rows. To avoid this, Spark sorts the rows and each task writes
its Arrow batches directly to Hive-style `key=value` partition directories. Other file systems do not have this
overhead and use Spark's built-in writer.
"""

import gzip
import sys
import tempfile
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr

from tapcast.sources.workspace import exists, qualify_path

_GZIP_LEVEL = 4
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def resolve_new_local_path(spark: SparkSession, path: str) -> Path | None:
    """Return `path` as a local path, or None if it is on another file system or already exists."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return Path(local_path) if scheme == "file" and not exists(spark, path) else None


def write_lines(
    df: DataFrame,
    target_dir: Path,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str],
    rows_per_file: int | None = None,
    compressed: bool = False,
    heading: str = "",
) -> None:
    """Write the `text` column as lines of partitioned CSV files, each of which starts with `heading`."""

    def write_file(path_stem: Path, batches: Iterator[pa.RecordBatch]) -> None:
        with (
            gzip.open(f"{path_stem}.csv.gz", "wb", _GZIP_LEVEL)
            if compressed
            else open(f"{path_stem}.csv", "wb")
        ) as file:
            file.write(heading.encode())
            for batch in batches:
                lines = pa.ListArray.from_arrays(
                    [0, len(batch)], batch["text"].cast(pa.string())
                )
                file.write(pc.binary_join(lines, "\n")[0].as_buffer())
                file.write(b"\n")

    _write_atomically(
        df.sortWithinPartitions(*partition_cols, *sort_cols),
        ["text"],
        target_dir,
        partition_cols,
        write_file,
        rows_per_file,
    )


def write_parquet(
    df: DataFrame, target_dir: Path, partition_cols: Sequence[str]
) -> None:
    """Write Parquet files partitioned by `partition_cols`, which are stored only in the directory names."""

    def write_file(path_stem: Path, batches: Iterator[pa.RecordBatch]) -> None:
        first_batch = next(batches)
        options = {"store_schema": False, "write_page_checksum": True}
        with open(f"{path_stem}.parquet", "wb") as file, pq.ParquetWriter(
            file, first_batch.schema, **options
        ) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)

    _write_atomically(
        df.sortWithinPartitions(*partition_cols),
        df.drop(*partition_cols).columns,
        target_dir,
        partition_cols,
        write_file,
    )


def _write_atomically(
    sorted_df: DataFrame,
    data_cols: Sequence[str],
    target_dir: Path,
    partition_cols: Sequence[str],
    write_file: Callable[[Path, Iterator[pa.RecordBatch]], None],
    rows_per_file: int | None = None,
) -> None:
    """Write to a staging directory, then commit to `target_dir` with a single rename.

    Each task attempt writes to its own subdirectory. Only the output of successful attempts is committed.
    """
    path_segments = [
        expr(
            f"concat('{name}=', coalesce(nullif(string({name}), ''), '{_NULL_PARTITION_VALUE}'))"
        )
        for name in partition_cols
    ]
    output_df = sorted_df.select(
        concat_ws("/", *path_segments).alias("_folder"), *data_cols
    )
    target_dir.parent.mkdir(parents=True, exist_ok=True)
    with tempfile.TemporaryDirectory(
        prefix="_writing-", dir=target_dir.parent, ignore_cleanup_errors=True
    ) as staging_dir:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_context = TaskContext.get()
            attempt_dir = Path(staging_dir, str(task_context.taskAttemptId()))
            attempt_dir.mkdir()
            for (partition_dir, file_index), file_batches in groupby(
                _split_batches_by_file(batches, rows_per_file or sys.maxsize),
                lambda item: item[0],
            ):
                (attempt_dir / partition_dir).mkdir(
                    parents=True, exist_ok=file_index > 0
                )
                write_file(
                    attempt_dir
                    / partition_dir
                    / f"part-{task_context.partitionId():05}-{file_index:05}",
                    (batch for _, batch in file_batches),
                )
            yield pa.record_batch({"attempt": [task_context.taskAttemptId()]})

        merged_dir = Path(staging_dir, "table")
        merged_dir.mkdir()
        for (attempt_id,) in output_df.mapInArrow(
            write_partition, "attempt bigint"
        ).collect():
            _merge_directories(Path(staging_dir, str(attempt_id)), merged_dir)
        (merged_dir / "_SUCCESS").touch()
        merged_dir.rename(target_dir)


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], rows_per_file: int
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Split sorted batches at output file boundaries, yielding `((partition_dir, file_index), batch)` pairs."""
    current_dir, n_rows = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch["_folder"])
        data_batch = batch.drop_columns("_folder")
        for partition_dir, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            if partition_dir != current_dir:
                current_dir, n_rows = partition_dir, 0
            while start < end:
                size = min(end - start, rows_per_file - n_rows % rows_per_file)
                yield (partition_dir, n_rows // rows_per_file), data_batch.slice(
                    start, size
                )
                start, n_rows = start + size, n_rows + size


def _merge_directories(source_dir: Path, target_dir: Path) -> None:
    for entry in list(source_dir.iterdir()):
        if (target_dir / entry.name).exists():
            _merge_directories(entry, target_dir / entry.name)
        else:
            entry.rename(target_dir / entry.name)
