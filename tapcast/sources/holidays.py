"""The default `holidays` table, generated from New Zealand's public holiday rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline

from tapcast.operators.columns import with_sql_columns

# Matariki follows the lunar calendar, so its dates are set by statute.
MATARIKI = """
    2022-06-24 2023-07-14 2024-06-28 2025-06-20 2026-07-10 2027-06-25 2028-07-14 2029-07-06 2030-06-21
    2031-07-11 2032-07-02 2033-06-24 2034-07-07 2035-06-29 2036-07-18 2037-07-10 2038-06-25 2039-07-15
    2040-07-06 2041-07-19 2042-07-11 2043-07-03 2044-06-24 2045-07-07 2046-06-29 2047-07-19 2048-07-03
    2049-06-25 2050-07-15 2051-06-30 2052-06-21
""".split()

# Maps each holiday name to (month, day, offset in days to the observed date when it falls on a Sunday). The
# Saturday offset is always two. Consecutive holidays shift by two days so that they do not overlap.
FIXED_DATE_HOLIDAYS = {
    "New Year": (1, 1, 2),
    "Day after New Year": (1, 2, 2),
    "Waitangi Day": (2, 6, 1),
    "Anzac Day": (4, 25, 1),
    "Christmas Day": (12, 25, 2),
    "Boxing Day": (12, 26, 2),
}

# The date of the Easter full moon, using Lichtenberg's variant of Gauss's Easter algorithm.
_FULL_MOON = (
    {
        "_shift": "15 + (3 * (year div 100) + 3) div 4 - (8 * (year div 100) + 13) div 25"
    },
    {"_epact": "(19 * (year % 19) + _shift) % 30"},
    {
        "full_moon": "date_add(make_date(year, 3, 21), int(_epact - (_epact + year % 19 div 11) div 29))"
    },
)


def holiday_calendar(
    spark: SparkSession,
    first_year: int = 1890,
    last_year: int = 2100,
    anniversary: tuple[int, int] = (1, 22),
) -> DataFrame:
    """Build a holiday calendar by applying the current rules to every year in the range.

    The regional holiday is observed on the Monday nearest to `anniversary`, given as (month, day).
    """
    rules = {
        "Regional anniversary": f"next_day(make_date(year, {anniversary[0]}, {anniversary[1]}) - 4, 'MON')",
        "Good Friday": "next_day(full_moon, 'SUN') - 2",
        "Easter Monday": "next_day(full_moon, 'SUN') + 1",
        "Birthday of the Sovereign": "next_day(make_date(year, 5, 31), 'MON')",
        "Matariki": f"date(get(split('{' '.join(MATARIKI)}', ' '), year - {MATARIKI[0][:4]}))",
        "Labour Day": "next_day(make_date(year, 10, 21), 'MON')",
    }
    for name, (month, day, sunday_offset) in FIXED_DATE_HOLIDAYS.items():
        date_expr = rules[name] = f"make_date(year, {month}, {day})"
        rules[f"{name} (observed)"] = (
            f"{date_expr} + CASE weekday({date_expr}) WHEN 5 THEN 2 WHEN 6 THEN {sunday_offset} END"
        )
    years_df = spark.range(first_year, last_year + 1).selectExpr("int(id) AS year")
    for column_exprs in _FULL_MOON:
        years_df = with_sql_columns(years_df, column_exprs)
    holiday_structs = [
        expr(f"struct({rule} AS holiday_date, '{name}' AS holiday_name)")
        for name, rule in rules.items()
    ]
    return years_df.select(inline(array(*holiday_structs))).dropna()
