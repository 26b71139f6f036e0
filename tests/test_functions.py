from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit, struct

from tapcast.functions import dates, keys, stats, text, weather


def evaluate_column(spark, values: list, column, dtype: str = "string") -> list:
    """Evaluate the `column` expression over `values`, which are exposed as column `x`."""
    df = spark.range(1).select(explode(lit(values).cast(f"array<{dtype}>")).alias("x"))
    return [value for (value,) in df.select(column).collect()]


def test_parse_date_accepts_day_first_and_iso_formats(spark):
    date_strings = ["02/01/1890", " 1890-01-02 ", "2/1/1890"]
    assert (
        evaluate_column(spark, date_strings, dates.parse_date("x"))
        == [date(1890, 1, 2)] * 3
    )


def test_parse_date_returns_null_for_invalid_input(spark):
    invalid_dates = [
        "31/02/2021",
        "2021-2-3",
        "2021-02-03T00",
        "1/2/21",
        "44927",
        "0000-01-01",
        "1/2/2020\n",
        "",
        None,
    ]
    assert evaluate_column(spark, invalid_dates, dates.parse_date("x")) == [None] * len(
        invalid_dates
    )


@pytest.mark.parametrize(
    ("year", "last_day"),
    [(2024, date(2024, 12, 31)), (2000, date(2000, 12, 31)), (2100, None)],
)
def test_day_366_is_valid_only_in_leap_years(spark, year, last_day):
    actual = evaluate_column(
        spark, [0, 1, 366, 367], dates.date_from_day_of_year(str(year), "x"), "int"
    )
    assert actual == [None, date(year, 1, 1), last_day, None]


def test_calendar_features(spark):
    fields = struct(
        *[column.alias(name) for name, column in dates.calendar_features("x").items()]
    )
    (actual,) = evaluate_column(spark, [date(2024, 2, 10)], fields, "date")
    assert actual.asDict() == {
        "doy": 41,
        "month": 2,
        "mday": 29,
        "wday": 5,
        "season": 4,
    }


def test_parse_finite_number_accepts_only_finite_decimals(spark):
    cases = {" 1.5 ": 1.5, "-2": -2.0, "+.5": 0.5, "3.": 3.0, "1E-2": 0.01}
    cases |= dict.fromkeys(
        ["nan", "Infinity", "1e999", "0x1p3", "1d", "1,5", ".", "", "\t1"]
    )
    assert evaluate_column(
        spark, list(cases), text.parse_finite_number(col("x"))
    ) == list(cases.values())


def test_sanitized_folder_names_are_safe_and_distinct(spark):
    names = [
        "Final_a-1.v2",
        "a/b",
        "a?b",
        "é",
        "",
        "x" * 300,
        "x" * 301,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    actual = evaluate_column(spark, names, keys.sanitize_folder_name(col("x")))
    assert actual[0] == names[0] and len(set(actual)) == len(names)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) < 200 for name in actual
    )


def test_response_curves_match_reference_values(spark):
    curve_params = map(
        lit, (1.55629406869411, 0.00570206344127655, 23.5010798126459, 20.0097669512033)
    )
    actual = evaluate_column(
        spark,
        [8, 7, 10],
        weather.temperature_response(col("x"), *curve_params),
        "double",
    )
    assert actual == pytest.approx(
        [1.5525897798782502, 1.5524303873922085, 1.552940804599647], abs=1e-12
    )
    rain_expr = weather.rain_response(
        col("x"), lit(0.103210017085075), lit(0.0274298042058945)
    )
    assert evaluate_column(spark, [0, 3], rain_expr, "double") == pytest.approx(
        [1, 0.9918469628412316], abs=1e-12
    )


@pytest.mark.parametrize(("actuals", "r2"), [([1, 2, 3], -3), ([0.1, 0.1, 0.1], None)])
def test_r2_can_be_negative_and_is_null_for_constant_actuals(spark, actuals, r2):
    df = (
        spark.range(1)
        .select(explode(lit(actuals)).alias("x"))
        .withColumn("prediction", 4 - col("x"))
    )
    assert df.agg(*stats.error_metrics("x")).first().r2 == pytest.approx(r2)
