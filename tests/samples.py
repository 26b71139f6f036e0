"""Builders for small test input tables. All names, readings and malformed values are synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tapcast.domain import MEASURES
from tapcast.sources.tables import SCHEMAS

NAN = float("nan")
_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are filled with nulls."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _TYPES[dtype]) for column, dtype in columns])
    )


def write_tables(
    data_dir: Path, base: str | None = None, **rows_by_table: list[dict] | None
) -> str:
    """Write the tables as Parquet, prepending the rows in directory `base`. Tables set to `None` are skipped."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        if rows_by_table.get(name, []) is None:
            continue
        new_table = table(name, rows_by_table.get(name, []))
        base_tables = (
            [pq.read_table(f"{base}/{name}.parquet").cast(new_table.schema)]
            if base
            else []
        )
        pq.write_table(
            pa.concat_tables([*base_tables, new_table]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def site(
    site_id: int, area_id: int, slot: int, name: str = "Mill", **overrides
) -> dict:
    curve_params = {"x1": 1.5, "x2": 0.2, "x3": 20.0, "x4": 8.0, "x7": 0.2, "x8": 0.3}
    return (
        {"site_id": site_id, "area_id": area_id, "slot": slot, "site_name": name}
        | curve_params
        | overrides
    )


def make_weather(seed: int) -> dict:
    """Generate plausible weather readings deterministically from `seed`."""
    rng = np.random.default_rng(seed)
    readings = {name: round(rng.gamma(1.0, 4.0), 1) for name in MEASURES}
    return readings | {"tmax": round(rng.uniform(8, 28), 1)}


def make_upload(
    upload_id: int,
    area_id: int,
    n_days: int,
    hour: int = 0,
    start=date(2024, 8, 27),
    **overrides,
) -> list[dict]:
    """Build the rows of an uploaded climate file."""
    metadata = {
        "upload_id": upload_id,
        "area_id": area_id,
        "file_key": f"uploads/{upload_id}.csv",
    }
    metadata["uploaded_at"] = datetime(2025, 1, 1, hour, tzinfo=UTC)
    rows = []
    for i in range(n_days):
        day = start + timedelta(i)
        date_text = (
            f"{day.day}/{day.month}/{day.year}",
            f" {day} ",
            f"{day:%d/%m/%Y}",
        )[i % 3]
        row = {
            "line_no": i,
            "date_text": date_text,
            "day_of_year": day.timetuple().tm_yday,
        }
        rows.append(
            metadata
            | row
            | make_weather(upload_id + i)
            | {"stat_1": 200.0 + i}
            | overrides
        )
    return rows


def replicate(
    scenario: str, area_id: int, replicate_id: int, n_days: int, **overrides
) -> list[dict]:
    """Build the rows of a scenario replicate starting in late 2023."""
    metadata = {"scenario": scenario, "area_id": area_id, "replicate": replicate_id}
    days = [
        {"year_no": 2023 + (360 + i) // 365, "day_of_year": (360 + i) % 365 + 1}
        for i in range(n_days)
    ]
    return [
        metadata
        | day
        | make_weather(abs(replicate_id) + i)
        | {"stat_1": 210.0 + i}
        | overrides
        for i, day in enumerate(days)
    ]


def history(site_id: int, n_days: int, **overrides) -> list[dict]:
    """Build daily training rows where demand is linear in temperature, plus a weekend effect and Gaussian noise."""
    rng, rows = np.random.default_rng(site_id), []
    for i in range(n_days):
        day = date(2019, 10, 1) + timedelta(i)
        readings = make_weather(1000 * site_id + i)
        demand = (
            150 + 4 * readings["tmax"] + 12 * (day.weekday() >= 5) + rng.normal(0, 3)
        )
        site_values = {
            "stat": round(rng.normal(220, 5), 1),
            "restriction_level": i // 40 % 3,
            "demand": round(demand, 2),
        }
        rows.append(
            {"site_id": site_id, "obs_date": day} | readings | site_values | overrides
        )
    return rows


def make_stored_object(key: str, body: str | None = None) -> dict:
    return {
        "object_key": key,
        "modified_at": datetime(2025, 1, 1, tzinfo=UTC),
        "body_text": body,
    }


def make_delivered_file(
    file_id: int, key: str, body: str | None, hour: int = 0
) -> dict:
    return make_stored_object(key, body) | {
        "file_id": file_id,
        "modified_at": datetime(2025, 1, 1, hour, tzinfo=UTC),
    }


def make_scenario_file(
    series_names: list[str], rows: list[list], line_ending: str = "\n"
) -> str:
    """Build the text of a scenario file, padding series names and rows to the format's fixed column count."""
    series_lines = [
        f"  {name}  ,{i}" for i, name in enumerate((series_names + ["Spare"] * 44)[:44])
    ]
    data_lines = [
        row if isinstance(row, str) else ",".join(map(str, (row + [0] * 47)[:47]))
        for row in rows
    ]
    return line_ending.join(
        [
            "Made-up scenario",
            "",
            "Replicates, 2",
            "1, 365, 2030",
            "",
            "Series",
            *series_lines,
            *data_lines,
            "",
        ]
    )


def edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case rows for every table: very short series, missing columns, bad values and name collisions."""
    return {
        "sites": [
            site(9001, 900, 1, "Mill (Upper)"),
            site(9002, 900, 2, "Mill Upper", x4=0.0, x8=None),
            site(9003, 900, 10, "Côte Mill Upper", x2=None),
            site(9004, 902, 1, "Ford"),
        ],
        "month_factors": [
            {"site_id": 9001, "month_no": 9, "cm": 1.1},
            {"site_id": 9001, "month_no": 12},
            {"site_id": 9002, "month_no": 11, "cm": 0.9},
        ],
        "climate_days": _edge_case_uploads(),
        "scenario_days": _edge_case_scenarios(),
        "training_days": _edge_case_histories(),
        "bucket_objects": _edge_case_files() + _edge_case_scoring_objects(),
        "delivered_files": _edge_case_deliveries(),
        "observed_demand": [
            {
                "area_id": 900,
                "line_no": 1,
                "date_text": "2/9/2024",
                "site_1": 250.0,
                "site_2": 1.0,
                "site_5": 7.0,
            },
            {"area_id": 900, "line_no": 2, "date_text": "2024-09-02", "site_1": 260.0},
            {
                "area_id": 900,
                "line_no": 3,
                "date_text": "03/09/2024 ",
                "site_1": 260.0,
                "site_10": 0.0,
            },
            {"area_id": 900, "line_no": 4, "date_text": "2024-9-4", "site_1": 1.0},
        ],
        "stored_predictions": [
            {
                "site_id": 9001,
                "period_name": "historical",
                "date_text": "2/9/2024",
                "prediction": 300.0,
            },
            {
                "site_id": 9001,
                "period_name": "training",
                "date_text": "2024-09-02",
                "prediction": 240.0,
            },
            {
                "site_id": 9001,
                "period_name": "training",
                "date_text": "02/09/2024",
                "prediction": 245.0,
            },
            {
                "site_id": 9001,
                "period_name": "training",
                "date_text": "03/09/2024",
                "prediction": 255.0,
            },
            {
                "site_id": 9001,
                "period_name": "post_training",
                "date_text": "2024-09-02",
            },
            {
                "site_id": 9001,
                "period_name": "Training",
                "date_text": "2024-09-05",
                "prediction": 1.0,
            },
            {
                "site_id": 9002,
                "period_name": "historical",
                "date_text": "10/10/1582",
                "prediction": 1e-7,
            },
            {
                "site_id": 9999,
                "period_name": "training",
                "date_text": "2024-09-02",
                "prediction": 1.0,
            },
        ],
        "study_results": [
            {
                "site_id": 9001,
                "study": study,
                "learner": learner,
                "entry_name": entry_name,
            }
            | metrics
            for study, learner, entry_name, metrics in (
                ("ablation", "forest", "season", {"rmse": 0.0, "mae": 0.0}),
                ("ablation", "forest", "tmax", {"rmse": 1.0}),
                ("ablation", "other", "season", {"mae": 1.0}),
                ("ablation", "forest", "Tmax", {"rmse": 1.0, "mae": 1.0}),
                ("benchmark", "other", "all", {"rmse": 2.0}),
                ("benchmark", "linear", "all", {"rmse": 2.0}),
                ("importance", "forest", "élan", {"score": 0.9}),
                ("importance", "forest", "Zenith", {"score": 0.9}),
                ("importance", "linear", "tmax", {"score": 1.0}),
                ("tuning", "neural", "trial", {"score": 3.0}),
                ("tuning", "linear", "trial", {"score": 3.0}),
            )
        ],
        "restrictions": [
            {"date_text": "2/9/2024", "restriction_level": 3},
            {"restriction_level": 2},
        ],
    }


def _edge_case_uploads() -> list[dict]:
    valid_rows = make_upload(90001, 900, 12)
    invalid_dates = (
        "31/02/2021",
        "2024-9-1",
        "1/9/24",
        "2024-09-01 00:00",
        "2024-09-01\n",
        "\t1/9/2024",
        "",
        None,
    )
    return [
        *valid_rows,
        *valid_rows[:3],
        valid_rows[7]
        | {
            "line_no": 50,
            "aquifer": NAN,
            "tmax": None,
            "stat_1": NAN,
            "day_of_year": None,
        },
        valid_rows[0] | {"line_no": 51, "date_text": "02/01/1890"},
        valid_rows[0] | {"line_no": 52, "date_text": "1/2/0202"},
        valid_rows[0] | {"line_no": 53, "date_text": "9999-12-31"},
        *[
            valid_rows[0] | {"line_no": 60 + i, "date_text": text}
            for i, text in enumerate(invalid_dates)
        ],
        *make_upload(90000, 900, 9),
        *make_upload(90002, 900, 9, hour=5, sun=NAN),
        *make_upload(90003, 900, 9, hour=6, file_key="Uploads/90003.csv"),
        *make_upload(90004, 900, 4, hour=7),
        *make_upload(90005, 900, 2, hour=8, date_text="Date"),
        *make_upload(90006, 901, 9),
        *[
            row
            for n in (1, 2, 3)
            for row in make_upload(
                90010 + n, 902, n, hour=9 - n, start=date(2025, 1, 1)
            )
        ],
    ]


def _edge_case_scenarios() -> list[dict]:
    valid_rows = replicate("Final_odd", 900, 1, 9)
    edge_case_names = ("Final_odd ", "Final_é/a=b%20", "", "007", "Final_" * 60)
    return [
        *valid_rows,
        *valid_rows[:2],
        *[
            valid_rows[0] | {"day_of_year": day, "year_no": 2100}
            for day in (0, 365, 366, -5, 2**31 - 1)
        ],
        valid_rows[0]
        | {"day_of_year": 366, "year_no": 2024, "aquifer": NAN, "kerburnrain": None},
        *replicate("Final_odd", 900, -9, 3),
        *replicate("Final_odd", 900, 10**12, 2),
        *replicate("Final_odd", 900, 8, 4, pe=NAN),
        *replicate("Final_odd", 900, 9, 4, aquifer=None),
        *replicate("Final_no_sites", 901, 1, 3),
        *[row for name in edge_case_names for row in replicate(name, 902, 1, 3)],
    ]


def _edge_case_histories() -> list[dict]:
    sparse_sun_rows = [
        row | {"sun": None} if i < 110 else row
        for i, row in enumerate(history(9002, 130))
    ]
    return [
        *history(9001, 120, demand=200.1, pe=0.1),
        *[row | {"stat": None, "restriction_level": None} for row in sparse_sun_rows],
        *history(9003, 2, demand=None),
        *history(9003, 3)[2:],
        *history(9004, 110, wvrain=None),
        *history(9998, 1),
        *history(9999, 25, demand=None, aquifer=None),
    ]


def _edge_case_files() -> list[dict]:
    series_names = [
        "Max temp",
        "PCD_Mill_Upper",
        "PCD_Mill Upper",
        "Max temp",
        "PCD_Nowhere",
        "Aquifer Recharge 12.",
    ]
    series_names += ["Potential Evaporatio", "SunshineHrs", "WVRain", "KelburnRain"]
    raw_values = (
        " 1.5 ",
        "+2",
        ".5",
        "3.",
        "1e2",
        "1e999",
        "nan",
        "inf",
        "0x10",
        "1d",
        "",
        "****",
    )
    rows = [
        [1, i + 1, 2030, value, value, 7, 8, 9, i] for i, value in enumerate(raw_values)
    ]
    rows += [
        [" +1 ", 2, 2030, 30],
        [1, 366, 2030],
        ["1.0", 20, 2030],
        [2, 366, 2028],
        "1,21,2030,4",
        "1," * 47,
    ]
    training_csv = "\n  \n Tmax , Date,Ford,Tmax,,Remark\n" + "".join(
        f"{value},{i % 9 + 1}/1/2020,{i},9,,two  words\n"
        for i, value in enumerate(raw_values)
    )
    return [
        make_stored_object(
            "scenarios/odd.v2.csv", make_scenario_file(series_names, rows, "\r\n")
        ),
        make_stored_object(
            "scenarios/odd.csv", make_scenario_file(series_names[:-1], rows[:2])
        ),
        make_stored_object("scenarios/short.csv", "only\na preamble\n"),
        make_stored_object("scenarios/listed.csv"),
        make_stored_object(
            "TrainingData/a/b/Ford.csv",
            training_csv + "NaN,31/2/2020\n NaN ,31/2/2020,,,,,cut\r\n1\n",
        ),
        make_stored_object(
            "TrainingData/Côte 100%.csv", "Date,Côte 100%\n2020-01-01,1\n2020-01-02,2"
        ),
        make_stored_object("TrainingData/Header.csv", "Date,Header\n"),
        make_stored_object("TrainingData/Notes.csv", "Remark\nfine\n"),
        make_stored_object("TrainingData/Blank.csv", " \n\n"),
        make_stored_object("TrainingData/Listed.csv"),
        make_stored_object(
            "data/Côte (Mill) xpARA.csv", '\n"x8", x1 ,"x1"\r\n"2", 1e-3 ,9\n7,7,7'
        ),
        make_stored_object("data/Listed xpARA.csv"),
        make_stored_object("data/old/Ford xpARA.csv", '"x1"\n1'),
    ]


def _edge_case_deliveries() -> list[dict]:
    csv_text = "\r\n Ford ,Date,Mill Upper,Tmax,Tmax,Day of Year,month\r\n \n1, 2/9/2024 ,2,3,4,0245,03,5\n,,nan,,,7,3\n9"
    output_prefix = "TransformedOutputs/InferenceData"
    return [
        make_delivered_file(9000, "uploads/a/b.csv", csv_text),
        make_delivered_file(9001, "observed/b.csv", csv_text),
        make_delivered_file(9002, "Uploads/c.csv", csv_text),
        make_delivered_file(9003, "data/a/b/cm.csv", csv_text),
        make_delivered_file(9004, "data/newcm.csv", "month,Mill Upper\n1,5", hour=1),
        make_delivered_file(
            9005, "observed/tied.csv", "Date,Côte Mill Upper\nnever,1e3"
        ),
        make_delivered_file(9006, "observed/header.csv", "Date,Mill Upper\n", hour=2),
        make_delivered_file(9007, "observed/listed.csv", None, hour=3),
        make_delivered_file(9008, "uploads/undated.csv", "date,Ford\n1/1/2025,1"),
        *[
            make_delivered_file(
                9010 + n,
                f"{output_prefix}/MillUpper/Mill Upper_{n}.csv.out",
                f"{n}\r\nNA\n",
            )
            for n in (2, 10)
        ],
        make_delivered_file(
            9030, f"{output_prefix}/CôteMillUpper/Côte Mill Upper_0.csv.out", " \n"
        ),
        make_delivered_file(9031, f"{output_prefix}/Ford/Ford_0.csv.out", "1\n2\n3"),
    ]


def _edge_case_scoring_objects() -> list[dict]:
    output_prefix = "TransformedOutputs/Simulation"
    return [
        *[
            make_stored_object(
                f"{output_prefix}/Final_odd/MillUpper/Mill Upper_{n}.csv.out",
                f"{n}\r\n \n",
            )
            for n in range(12)
        ],
        make_stored_object(
            f"{output_prefix}/Final_odd/MillUpper/Mill Upper_010.csv.out", "NA\n 5 "
        ),
        make_stored_object(
            f"{output_prefix}/Final_odd/MillUpper/Mill Upper_5000.csv.out", "1\n" * 30
        ),
        make_stored_object(
            f"{output_prefix}/Final_odd/MillUpper/Mill Upper_x.csv.out", "99"
        ),
        make_stored_object(f"{output_prefix}/Final_odd/Ford/Ford_0.csv.out", "1"),
        make_stored_object(f"{output_prefix}/Final_odd /Ford/Ford_0.csv.out"),
        make_stored_object(f"{output_prefix}/Final_unloaded/Ford/Ford_1.csv.out", "2"),
        make_stored_object(f"{output_prefix}/Final_early/Ford/Ford.csv"),
        make_stored_object(f"{output_prefix}/Final_odd/MillUpper/Mill Upper.csv"),
        make_stored_object("Simulation/Final_odd/MillUpper/Mill Upper.csv"),
        make_stored_object("Simulation/Final_odd/CôteMillUpper/Côte Mill Upper.csv"),
        make_stored_object("Simulation/Final_odd/MillUpper/deeper/Mill Upper.csv"),
        make_stored_object("Simulation/results/007_full_results.csv"),
        make_stored_object("Simulation/results/Final_é/a=b%20_full_results.csv"),
    ]
