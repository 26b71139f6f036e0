"""Tests that a rerun into an existing output directory matches a fresh run and leaves other keys unchanged."""

from itertools import count

import pytest

from tapcast.plans import ingest, loading
from tests import samples
from tests.compare import written

SITES = [samples.site(1, 1, 1, "Mill"), samples.site(2, 1, 2, "Ford")]


@pytest.fixture
def rerun(spark, tmp_path):
    """Return a job runner that uses new input tables on each call and reuses the output directory (default `out`)."""
    run_ids = count()

    def run_job(job, folder="out", options=None, **tables):
        data_dir = samples.write_tables(
            tmp_path / f"data{next(run_ids)}", **{"sites": SITES} | tables
        )
        return job(spark, data_dir, str(tmp_path / folder), **options or {}).toArrow()

    return run_job


def stored(folder, *columns: str) -> set[tuple]:
    return set(written(folder)[list(columns)].itertuples(index=False, name=None))


def test_reingesting_upload_removes_stale_parsed_and_undated_lines(rerun, tmp_path):
    rerun(
        ingest.climate_ingest,
        climate_days=samples.make_upload(1, 1, 3)
        + samples.make_upload(2, 1, 3, date_text="?"),
    )
    rerun(
        ingest.climate_ingest,
        climate_days=samples.make_upload(1, 1, 3, date_text="?")
        + samples.make_upload(2, 1, 3),
    )
    assert stored(tmp_path / "out/climate", "upload_id") == {(2,)}
    assert stored(tmp_path / "out/undated_lines", "upload_id") == {(1,)}


def test_reingesting_corrected_scenario_file_clears_its_quarantined_lines(
    rerun, tmp_path
):
    def make_scenario_object(name: str, day: int) -> dict:
        return samples.make_stored_object(
            f"scenarios/{name}.csv",
            samples.make_scenario_file(["PCD_Mill"], [[1, day, 2030]]),
        )

    rerun(
        ingest.scenario_file_ingest,
        bucket_objects=[
            make_scenario_object("a b", 400),
            make_scenario_object("c", 400),
        ],
    )
    assert (
        rerun(
            ingest.scenario_file_ingest, bucket_objects=[make_scenario_object("a b", 4)]
        ).num_rows
        == 1
    )
    assert stored(tmp_path / "out/unusable_lines", "scenario") == {("c",)}


def test_newer_factor_sheet_overwrites_all_factors_for_its_area(rerun, tmp_path):
    rerun(
        loading.factor_sheet_load,
        delivered_files=[
            samples.make_delivered_file(1, "data/cm.csv", "month,Mill,Ford\n1,2,3")
        ],
    )
    rerun(
        loading.factor_sheet_load,
        delivered_files=[
            samples.make_delivered_file(2, "data/cm.csv", "month,Mill\n2,4")
        ],
    )
    assert stored(
        tmp_path / "out/month_factors.parquet", "site_id", "month_no", "cm"
    ) == {(1, 2, 4)}
