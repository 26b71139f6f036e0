"""Tests for loading from an on-disk object store, CSV tables and sheets. All file contents are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.csv
from dateutil.easter import easter

from tapcast.__main__ import build_parser, main
from tapcast.plans import ingest_sql, loading
from tapcast.plans.ingest import climate_ingest
from tapcast.sources.holidays import holiday_calendar
from tapcast.sources.tables import Tables
from tapcast.streaming.uploads import upload_feature_stream
from tests import samples
from tests.compare import assert_same_rows, run_sql, to_pandas, written

SITES = [
    samples.site(1, 5, 1, "Mill"),
    samples.site(2, 5, 3, "Mill (Côte)"),
    samples.site(3, 6, 1, "Ford"),
]

CLIMATE_SHEET = """Date,Mill (Côte),Day of Year,Tmax,Aquifer,PE,Sun,WVRain,KerburnRain,Mill
31/08/2024,210,243,12,10,1,4,21,0,200
2024-09-01,NA,244,13,5,2,5,42,1,201
"""


def write_object_store(
    folder: Path, files: dict[str, str], table_name: str = "bucket_objects"
) -> str:
    """Create a data directory with a file-backed object store and return its path."""
    data_dir = samples.write_tables(folder, sites=SITES, **{table_name: None})
    for key, text in files.items():
        path = folder / table_name / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    return data_dir


def test_reads_directory_as_object_table(spark, tmp_path):
    files = {"TrainingData/archive/Mill + Ford 100%.csv": "Date\n", "a=1/b.txt": "Côte"}
    objects_df = Tables(spark, write_object_store(tmp_path / "my data", files))[
        "bucket_objects"
    ]
    assert dict(objects_df.select("object_key", "body_text").collect()) == files


def test_sheet_loads_map_site_columns_to_slots(spark, tmp_path):
    sheets = {
        "uploads/daily.csv": CLIMATE_SHEET,
        "uploads/unknown.csv": "Date,Elsewhere\n1/1/2025,3",
        "observed/mill.csv": "Mill Côte,Date,Ford,Notes,Date\n250,1/9/2024\n#VALUE!, 2/9/2024\n",
        "data/cm.csv": "month,Ford\n1,1.2\n13,9\n1,1.1\n2,\n",
    }
    data_dir = write_object_store(tmp_path / "data", sheets, "delivered_files")
    output_dir = str(tmp_path / "loaded")
    for job in (
        loading.climate_sheet_load,
        loading.demand_sheet_load,
        loading.factor_sheet_load,
    ):
        job(spark, data_dir, output_dir)

    def read_output(table_name: str, *columns: str) -> list[tuple]:
        return sorted(
            map(tuple, Tables(spark, output_dir)[table_name].select(*columns).collect())
        )

    climate = read_output(
        "climate_days", "line_no", "area_id", "tmax", "stat_1", "stat_2", "stat_3"
    )
    assert climate == [(2, 5, 12, 200, None, 210), (3, 5, 13, 201, None, None)]
    assert read_output("observed_demand", "area_id", "date_text", "site_3") == [
        (5, "1/9/2024", 250),
        (5, "2/9/2024", None),
    ]
    assert read_output("month_factors", "site_id", "month_no", "cm") == [
        (3, 1, 1.1),
        (3, 2, None),
    ]
    assert sorted(
        written(tmp_path / "loaded/set_aside")[
            ["object_key", "part", "reason"]
        ].values.tolist()
    ) == [
        ["data/cm.csv", "line 3: 13,9", "no valid month"],
        ["observed/mill.csv", "column 3: Ford", "site of another area"],
        ["observed/mill.csv", "column 4: Notes", "no such site"],
        ["observed/mill.csv", "column 5: Date", "repeats an earlier column"],
        ["uploads/unknown.csv", "file", "no column of a registered site"],
    ]


def test_loads_latest_valid_version_and_reports_rejected_input(spark, tmp_path):
    def make_version(tmax: int, *labels: str) -> str:
        return samples.make_scenario_file(
            ["Max temp", *labels], [[1, 5, 2030, tmax, 200, 210], [1, 400, 2030]]
        )

    v10_lines = make_version(
        10, "PCD_Mill_Côte", "PCD_Mill", "PCD_Ford", "PCD_Nowhere"
    ).splitlines()
    lines = [
        {"object_key": "scenarios/a.v10.csv", "line_no": n, "line_text": text}
        for n, text in enumerate(v10_lines, 1)
    ]
    bodies = {
        "a.csv": make_version(1, "PCD_Mill"),
        "a.v2.csv": make_version(2, "PCD_Mill"),
        "a.v11.csv": samples.make_scenario_file(["PCD_Mill"], []),
        "b.csv": make_version(1, "PCD_Nowhere"),
    }
    objects = [
        samples.make_stored_object(f"scenarios/{name}", body)
        for name, body in bodies.items()
    ]
    data_dir = samples.write_tables(
        tmp_path / "data", sites=SITES, bucket_objects=objects, scenario_lines=lines * 2
    )
    days_df = loading.scenario_table_load(spark, data_dir, str(tmp_path))
    assert days_df.select("scenario", "tmax", "stat_1", "stat_3").collect() == [
        ("a", 10, 210, 200)
    ]
    report = written(tmp_path / "set_aside").sort_values(["object_key", "part"])
    assert list(zip(report.object_key, report.part.str[:17], report.reason)) == [
        ("scenarios/a.csv", "file", "superseded by scenarios/a.v10.csv"),
        ("scenarios/a.v10.csv", "baseline: Ford", "site of another area"),
        ("scenarios/a.v10.csv", "baseline: Nowhere", "no such site"),
        ("scenarios/a.v10.csv", "line 52: 1,400,20", "impossible date"),
        ("scenarios/a.v11.csv", "file", "no usable line"),
        ("scenarios/a.v2.csv", "file", "superseded by scenarios/a.v10.csv"),
        ("scenarios/b.csv", "file", "no baseline of a registered site"),
    ]


def test_stream_ingests_sheet_from_object_store(spark, tmp_path):
    data_dir = write_object_store(
        tmp_path / "data",
        {"uploads/daily.csv": CLIMATE_SHEET, "other/daily.csv": CLIMATE_SHEET * 2},
    )
    features_df = upload_feature_stream(
        spark, data_dir, str(tmp_path / "out"), source="bucket_objects"
    )
    actual = sorted(
        map(
            tuple,
            features_df.select(
                "site_id", "date", "aquifer", "rainlag1", "stat"
            ).collect(),
        )
    )
    assert actual == [
        (1, date(2024, 9, 1), 1, 2, 201),
        (2, date(2024, 9, 1), 1, 2, 210),
    ]


def test_partitioned_scenario_read_matches_whole_file_read(spark, tmp_path):
    lines = [
        [replicate, day, 2030, day, tmax]
        for tmax in (10, 20)
        for replicate in (1, 9)
        for day in range(99)
    ]
    data_dir = write_object_store(
        tmp_path,
        {
            "scenarios/a b.csv": samples.make_scenario_file(
                ["PCD_Mill_Côte", "Max temp"], lines
            )
        },
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    partitioned_df = loading.scenario_table_load(
        session, data_dir, files_dir=f"{data_dir}/bucket_objects/scenarios"
    )
    assert (
        partitioned_df.where(
            "tmax = 20 AND stat_3 = day_of_year AND area_id = 5"
        ).count()
        == 2 * 98
    )
    assert_same_rows(partitioned_df, loading.scenario_table_load(spark, data_dir))


def test_climate_ingest_reads_csv_with_header(spark, tmp_path):
    lines = samples.make_upload(1, 5, 6, sun=samples.NAN) + samples.make_upload(
        2, 5, 2, date_text="n/a"
    )
    pyarrow.csv.write_csv(samples.table("climate_days", lines), tmp_path / "lines.csv")
    actual = climate_ingest(
        spark, str(tmp_path / "absent"), climate_path=str(tmp_path / "lines.csv")
    )
    assert_same_rows(
        actual,
        run_sql(
            samples.write_tables(tmp_path, climate_days=lines),
            ingest_sql.CLIMATE_INGEST,
        ),
    )


def test_default_holiday_calendar(spark):
    holidays = (
        to_pandas(holiday_calendar(spark))
        .groupby("holiday_name")
        .holiday_date.apply(sorted)
    )
    assert [
        (monday - easter(monday.year)).days for monday in holidays["Easter Monday"]
    ] == [1] * 211
    assert {day.strftime("%A") for day in holidays["Matariki"]} == {"Friday"}
    actual = {
        f"{day.day}/{day.month}"
        for dates in holidays
        for day in dates
        if day.year == 2022
    }
    assert actual == set(
        "1/1 2/1 3/1 4/1 24/1 6/2 7/2 15/4 18/4 25/4 6/6 24/6 24/10 25/12 26/12 27/12".split()
    )


def test_cli_parses_options_and_saves_results(spark, small_data, tmp_path):
    options = build_parser().parse_args(
        "experiment_run in --studies ablation ensemble --train-share .8".split()
    )
    assert (options.studies, options.train_share, options.output_dir) == (
        ["ablation", "ensemble"],
        0.8,
        None,
    )
    main(
        [
            "drift_report",
            small_data,
            "--cut-off",
            "2100-01-01",
            "--save",
            str(tmp_path / "drift"),
        ]
    )
    assert set(written(tmp_path / "drift").split) == {"train"}
