"""Tests that streams converge to the batch result regardless of batch boundaries, ordering, duplicates and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapcast.sources import sinks, workspace
from tapcast.sources.tables import Tables
from tapcast.streaming.progress import scoring_progress_stream
from tapcast.streaming.progress_sql import SCORING_PROGRESS_STREAM
from tapcast.streaming.uploads import AreaPublisher, upload_feature_stream
from tapcast.streaming.uploads_sql import UPLOAD_FEATURE_STREAM
from tests import samples
from tests.compare import assert_same_rows, run_sql, written


class StreamingInputFolder:
    """A data directory with one table that receives files incrementally, plus optional static tables."""

    def __init__(self, folder: Path, name: str, **static_tables: list[dict]):
        self.name = name
        self.others = static_tables
        self.folder = folder
        self.rows = []
        self.data_dir = samples.write_tables(
            folder / "live", **static_tables, **{name: None}
        )
        (folder / "live" / f"{name}.parquet").mkdir()

    def deliver(self, *files: list[dict]) -> None:
        for rows in files:
            self.rows += rows
            pq.write_table(samples.table(self.name, rows), self.folder / "arriving")
            (self.folder / "arriving").rename(
                f"{self.data_dir}/{self.name}.parquet/{len(self.rows)}"
            )

    def expected(self, sql: str):
        return run_sql(
            samples.write_tables(
                self.folder / "whole", **self.others, **{self.name: self.rows}
            ),
            sql,
        )


def test_upload_can_span_micro_batches_and_restarts(spark, tmp_path):
    source = StreamingInputFolder(
        tmp_path, "climate_days", sites=[samples.site(1, 1, 1), samples.site(2, 2, 1)]
    )
    latest_upload = samples.make_upload(10, 1, 20, hour=9)
    older_upload = samples.make_upload(11, 1, 20, hour=3)
    for lines in (
        latest_upload[8:] + samples.make_upload(20, 2, 9),
        older_upload + latest_upload[:12],
    ):
        source.deliver(lines)
        actual = upload_feature_stream(spark, source.data_dir, str(tmp_path / "out"))
        assert_same_rows(actual, source.expected(UPLOAD_FEATURE_STREAM))


def test_publisher_replays_failed_batches_and_excludes_invalid_uploads(spark, tmp_path):
    source = StreamingInputFolder(tmp_path, "climate_days")
    failures = []

    def count_lines(df):
        if failures:
            raise failures.pop()
        return df.groupBy("area_id", "upload_id").count()

    def run_stream() -> list[tuple]:
        publisher = AreaPublisher(
            Tables(spark, source.data_dir), str(tmp_path / "out"), count_lines
        )
        publisher.follow("climate_days")
        return sorted(
            map(
                tuple,
                publisher.current(
                    "area_id bigint, upload_id bigint, count bigint"
                ).collect(),
            )
        )

    source.deliver(
        samples.make_upload(1, 1, 8)
        + samples.make_upload(2, 1, 9, hour=1)
        + samples.make_upload(3, 2, 7)
    )
    assert run_stream() == [(1, 2, 9), (2, 3, 7)]

    source.deliver(
        samples.make_upload(4, 1, 9, hour=2, pe=None) + samples.make_upload(5, 3, 6)
    )
    failures.append(OSError("a made-up outage"))
    with pytest.raises(StreamingQueryException, match="outage"):
        run_stream()
    assert run_stream() == [(1, 2, 9), (2, 3, 7), (3, 5, 6)]
    assert list(written(tmp_path / "out/checks").problem.dropna()) == [
        "no values for pe"
    ]

    null_sun_lines = samples.make_upload(
        2, 1, 9, hour=1, sun=None
    ) + samples.make_upload(3, 2, 7, sun=None)
    source.deliver(
        [line | {"line_no": line["line_no"] + 100} for line in null_sun_lines]
    )
    assert run_stream() == [(1, 1, 8), (3, 5, 6)]


def test_scoring_progress_counts_every_file_once(spark, tmp_path, awkward_data):
    objects = pq.read_table(f"{awkward_data}/bucket_objects.parquet").to_pylist()
    random.Random(1).shuffle(objects)
    source = StreamingInputFolder(tmp_path, "bucket_objects")
    for files in ([objects[:30], objects[20:50]], [objects[45:] + objects[:10]]):
        source.deliver(*files)
        actual = scoring_progress_stream(
            spark, source.data_dir, str(tmp_path / "out"), files_per_batch=1
        )
        assert_same_rows(actual, source.expected(SCORING_PROGRESS_STREAM))


@pytest.mark.parametrize("table", ["climate_days", "bucket_objects"])
def test_micro_batches_have_bounded_reads_and_clean_up_staging_files(
    spark, tmp_path, monkeypatch, table
):
    session = spark.newSession()
    source = StreamingInputFolder(tmp_path, table)
    files_read = []
    session.conf.set("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "scratch"))
    original_read = sinks._read_folders

    def read_and_count(*args):
        files_read.append(len((df := original_read(*args)).inputFiles()))
        assert len(list(tmp_path.glob("scratch/*"))) <= 3
        return df

    monkeypatch.setattr(sinks, "_read_folders", read_and_count)
    if table == "climate_days":
        source.deliver(*[samples.make_upload(i, i % 2, 6, hour=i) for i in range(20)])
        AreaPublisher(
            Tables(session, source.data_dir), str(tmp_path / "out"), lambda df: df
        ).follow(table, 1)
        assert set(written(tmp_path / "out/published").upload_id) == {18, 19}
    else:
        source.deliver(
            *[
                [samples.make_stored_object(f"Simulation/s{i % 2}/{i}/a.csv")]
                for i in range(20)
            ]
        )
        status_df = scoring_progress_stream(
            session, source.data_dir, str(tmp_path / "out"), files_per_batch=1
        )
        assert [row.n_inputs for row in status_df.collect()] == [
            10,
            10,
        ] and files_read.pop() == 2
    assert (
        len(files_read) >= 20
        and max(files_read) == 1
        and not list(tmp_path.glob("scratch/*"))
    )


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    source = StreamingInputFolder(tmp_path, "bucket_objects")
    session = spark.newSession()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            scoring_progress_stream,
            session,
            source.data_dir,
            str(tmp_path / "out"),
            poll_seconds=1,
        )
        while not session.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            for key in (
                "Simulation/a/Mill/Mill.csv",
                "TransformedOutputs/Simulation/a/Mill/Mill.csv",
            ):
                source.deliver([samples.make_stored_object(key)])
                while query.isActive and sum(
                    progress.numInputRows for progress in query.recentProgress
                ) < len(source.rows):
                    query.processAllAvailable()
        finally:
            query.stop()
    assert [tuple(row) for row in future.result().collect()] == [
        ("a", 1, 1, 0, "ready")
    ]
