import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tapcast.jobs import discover_jobs
from tests import samples
from tests.compare import run_sql


class JobRun(NamedTuple):
    """A job's result table and output folder."""

    table: pa.Table
    folder: Path

    @property
    def rows(self) -> pd.DataFrame:
        return self.table.to_pandas()


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Query planning and codegen dominate the runtime on small tables. These settings reduce that overhead.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folder sf0.001.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory) -> str:
    """Write the small dataset with edge-case rows and files added, and return its path."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), base=small_data, **samples.edge_case_rows()
    )


@pytest.fixture(scope="session")
def site_days(awkward_data) -> pd.DataFrame:
    """Return the distinct training days of the edge-case dataset, sorted by site and date."""
    return run_sql(
        awkward_data, "SELECT DISTINCT * FROM training_days ORDER BY site_id, obs_date"
    ).to_pandas()


@pytest.fixture(scope="session")
def run_of(request, spark, awkward_data, tmp_path_factory):
    """Yield a function that returns a job's result on the edge-case dataset, running each job only once.

    The jobs of all selected tests are submitted up front, so that they run concurrently and share the cores.
    """

    def run_job(name: str, folder: Path) -> JobRun:
        job = discover_jobs()[name]
        options = (
            {"output_dir": str(folder)}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        return JobRun(job(spark, awkward_data, **options).toArrow(), folder)

    def submit_job(name: str):
        if name not in futures:
            futures[name] = pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        return futures[name]

    futures, pool = {}, ThreadPoolExecutor(4)
    for item in request.session.items:
        for mark in item.iter_markers("job"):
            submit_job(*mark.args)
    yield lambda name: submit_job(name).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, run_of) -> JobRun:
    return run_of(*request.node.get_closest_marker("job").args)
