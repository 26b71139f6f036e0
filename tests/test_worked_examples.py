"""Jobs on a few made-up rows whose results are worked out by hand, independently of the library's tables."""

import math
from datetime import date, timedelta

import pytest

from tapcast.plans import cleaning, ingest, loading, preprocessing
from tests import samples

# Rain doubles from day to day, so that every sum and lag of it has a value of its own.
WEATHER = [
    {"aquifer": 2.0**day, "pe": 10.0 + day, "tmax": 20.0 + day, "sun": 30.0 + day}
    for day in range(9)
]
API = [0, 2, 5.6, 12.48, 25.984, 52.7872, 106.22976, 212.983808, 426.3870464]
DECAY_FACTOR = math.exp(-0.2)
STORAGE = [
    sum(2**past * DECAY_FACTOR ** (day - past) for past in range(1, day + 1))
    * (1 - DECAY_FACTOR)
    * 5
    for day in range(9)
]

EXPECTED_LAST_DAY = {
    **{"aquifer": 256, "rainlag1": 128, "rainlag2": 64, "rainlag3": 32},
    **{
        "pe": 18,
        "pelag1": 17,
        "pelag2": 16,
        "pelag3": 15,
        "tmaxlag1": 27,
        "sunlag1": 37,
    },
    **{"rain_l2days": 128, "rain_l3days": 192, "rain_l4days": 224},
    **{"rain_l5days": 240, "rain_l6days": 248, "rain_l7days": 252},
    **{
        "api": API[8],
        "lagapi": API[7],
        "storage": STORAGE[8],
        "storagelag1": STORAGE[7],
    },
}


@pytest.fixture
def result(spark, tmp_path):
    def run(job, order: str, **tables) -> list[dict]:
        data_dir = samples.write_tables(
            tmp_path / job.__name__, **{"sites": [samples.site(1, 1, 1)]} | tables
        )
        return job(spark, data_dir).orderBy(*order.split()).toArrow().to_pylist()

    return run


def assert_row_matches(row: dict, expected: dict) -> None:
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_monthly_factors_skip_restricted_days_and_short_months(result):
    days = [date(2021, 1, 1) + timedelta(number) for number in range(31 + 28 + 27)]
    demand = [
        {
            "area_id": 1,
            "line_no": day.toordinal(),
            "date_text": str(day),
            "site_1": 100.0 * day.month,
        }
        for day in days
    ]
    levels = [
        {"date_text": str(day), "restriction_level": 2 if day < date(2021, 1, 4) else 1}
        for day in days
    ]
    rows = result(
        cleaning.monthly_factor_refit,
        "month_no",
        observed_demand=demand,
        restrictions=levels,
    )
    assert {row["month_no"]: row["cm"] for row in rows} == pytest.approx(
        {1: 100 / 150, 2: 200 / 150}
    )


def test_only_a_column_with_an_outlier_is_ranked_among_the_first_four_fifths(result):
    readings = {
        "aquifer": 1.0,
        "sun": 1.0,
        "wvrain": 1.0,
        "kerburnrain": 1.0,
        "stat": 1.0,
    }
    days = [
        day | {"pe": float(n), "tmax": float(n)}
        for n, day in enumerate(samples.history(1, 100, **readings))
    ]
    days[0]["pe"] = 1000.0
    rows = result(preprocessing.quantile_extremes, "obs_date", training_days=days)
    assert [rows[n]["pe"] for n in (0, 1, 40, 99)] == [1, 1 / 80, 40 / 80, 79 / 80]
    assert (rows[40]["tmax"], rows[40]["ranked_columns"]) == (40, ["pe"])


def test_only_values_on_thirty_fitting_days_are_encoded(result):
    # The 92 fitting days are October to December, with 40 days each at levels 0 and 1, and 12 at level 2.
    days = samples.history(1, 115)
    one_hot = result(preprocessing.one_hot_encoding, "obs_date", training_days=days)
    assert [one_hot[n]["hot_positions"] for n in (0, 45, 85, 100)] == [
        [0, 2],
        [1, 3],
        [4],
        [],
    ]
    assert {row["width"] for row in one_hot} == {5}
    codes = result(preprocessing.ordinal_encoding, "obs_date", training_days=days)
    assert [list(codes[n].values())[2:] for n in (0, 45, 85, 100)] == [
        [1, 1, 0],
        [2, 2, 0],
        [0, 3, 0],
        [0, 0, 0],
    ]


def test_upload_checks(result):
    lines = (
        samples.make_upload(1, 1, 6)
        + samples.make_upload(2, 1, 5, hour=1)
        + samples.make_upload(3, 1, 6, 2, pe=None, sun=None)
    )
    assert [
        tuple(row.values())
        for row in result(ingest.upload_checks, "upload_id", climate_days=lines * 2)
    ] == [
        (1, 1, 6, None, True),
        (2, 1, 5, "no day after 2024-08-31", False),
        (3, 1, 6, "no values for pe, sun", False),
    ]


def test_archived_training_files_only_fill_in(result):
    files = [
        samples.make_stored_object("TrainingData/Mill.csv", "Date,Mill\n2/1/2020,20"),
        samples.make_stored_object(
            "TrainingData/archive/Mill.csv", "Mill,Date\n1,1/1/2020\n2,2/1/2020"
        ),
    ]
    assert [
        row["demand"]
        for row in result(loading.training_table_load, "obs_date", bucket_objects=files)
    ] == [1, 20]


def test_only_a_complete_coefficient_file_refits_its_site(result):
    bodies = {
        "Mill": "x1,x2,x3,x4,x7,x8\n1,2,3,4,7,8",
        "Ford": "x1,x2,x3,x4,x7,x8\n1,2,3,4,7,NA",
    }
    files = [
        samples.make_stored_object(f"data/{name} xpARA.csv", body)
        for name, body in bodies.items()
    ]
    sites = [samples.site(1, 1, 1, "Mill"), samples.site(2, 1, 2, "Ford")]
    rows = result(ingest.refitted_sites, "site_id", sites=sites, bucket_objects=files)
    assert [(row["x1"], row["x8"], row["is_refitted"]) for row in rows] == [
        (1, 8, True),
        (1.5, 0.3, False),
    ]
