"""Tests for job output files and their overwrite behaviour on reruns."""

from datetime import date
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from tapcast.plans.predictions import forecast_consolidation
from tapcast.sources import workspace
from tapcast.sources.sinks import write_table
from tests import samples
from tests.compare import written


def test_rerun_overwrites_only_matching_partitions(spark, tmp_path):
    def write(values: str):
        df = spark.sql(f"FROM VALUES {values} AS t(name, part, edition)")
        return write_table(df, str(tmp_path), ["name", "part"])

    write("('a/b', 1, 1), ('a/b', 2, 1), ('', 1, 1)")
    stored_df = write("('a/b', 1, 2), ('007', 1, 2)")
    assert sorted(map(tuple, stored_df.collect())) == [
        ("", 1, 1),
        ("007", 1, 2),
        ("a/b", 1, 2),
        ("a/b", 2, 1),
    ]


def test_stage_writes_to_shared_folder(spark):
    staged_df = workspace.stage(spark.range(5))
    shared_dir = workspace.shared_folder(spark).removeprefix("file:")
    assert staged_df.count() == 5 and all(
        shared_dir in path for path in staged_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)


@pytest.mark.job("climate_ingest")
def test_undated_climate_lines_are_quarantined(run):
    assert sorted(
        written(run.folder / "undated_lines/upload_id=90001").line_no
    ) == list(range(60, 68))


@pytest.mark.job("scenario_file_ingest")
def test_invalid_scenario_lines_are_quarantined(run):
    reasons = (
        written(run.folder / "unusable_lines/scenario_folder=odd")
        .sort_values("line_no")
        .problem
    )
    assert list(reasons) == [
        "impossible date",
        "no replicate",
        "wrong number of fields",
        "wrong number of fields",
    ]


def test_consolidated_forecasts_are_partitioned_by_run_date(spark, tmp_path):
    sites = [samples.site(1, 5, 2, 'Mill, "Upper"'), samples.site(2, 5, 7, "Ford")]
    for day, prediction in ((1, 10.0), (2, 20.0), (2, 30.0)):
        rows = [
            {
                "site_id": 1,
                "period_name": "training",
                "date_text": "1/2/2020",
                "prediction": prediction,
            }
        ]
        data_dir = samples.write_tables(
            tmp_path / str(prediction), sites=sites, stored_predictions=rows
        )
        forecast_consolidation(spark, data_dir, str(tmp_path), date(2025, 7, day))
    csv_contents = [
        path.read_text()
        for path in sorted(tmp_path.glob("full_results/run_date=*/area_id=5/*.csv"))
    ]
    assert csv_contents == [
        f'Date,"Mill, ""Upper""",Ford\n2020-02-01,{prediction},\n'
        for prediction in (10.0, 30.0)
    ]
