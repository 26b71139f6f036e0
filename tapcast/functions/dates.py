"""Date parsing and calendar features."""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    cos,
    dayofmonth,
    dayofyear,
    expr,
    last_day,
    month,
    quarter,
    regexp_replace,
    trim,
    weekday,
    when,
)

from tapcast.domain import PERIODS, TRAINING_END, TRAINING_START

DAY_FIRST_FORMAT = "dd/MM/yyyy"

_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_ISO = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_date(text: Column | str) -> Column:
    """Parse a `d/M/yyyy` or `yyyy-MM-dd` date, ignoring surrounding spaces. Return null for anything else.

    A regex check followed by a cast avoids the exception a format-based parser throws for each malformed value.
    """
    text = trim(text)
    iso = when(text.rlike(_ISO), text).when(
        text.rlike(_DAY_FIRST), regexp_replace(text, _DAY_FIRST, "$3-$2-$1")
    )
    return iso.try_cast("date")


def date_from_day_of_year(year_col: str, doy_col: str) -> Column:
    """Build a Gregorian date from the named year and day-of-year columns, or null if either is out of range."""
    is_leap = f"{year_col} % 4 = 0 AND ({year_col} % 100 != 0 OR {year_col} % 400 = 0)"
    is_valid = f"{year_col} BETWEEN 1 AND 9999 AND {doy_col} BETWEEN 1 AND if({is_leap}, 366, 365)"
    return expr(
        f"if({is_valid}, date_add(make_date({year_col}, 1, 1), {doy_col} - 1), NULL)"
    )


def season(date_col: Column | str) -> Column:
    """Return the season: 1 for March-May, 2 for June-August, 3 for September-November, 4 for December-February."""
    return quarter(add_months(date_col, -2))


def calendar_features(date_col: Column | str) -> dict[str, Column]:
    """Return calendar features keyed by name. `mday` is the number of days in the month; `wday` is 0 on Monday."""
    return {
        "doy": dayofyear(date_col),
        "month": month(date_col),
        "mday": dayofmonth(last_day(date_col)),
        "wday": weekday(date_col),
        "season": season(date_col),
    }


def cosine_encode(position: Column, period: int = 365) -> Column:
    """Encode a cyclical feature as a cosine that peaks when `position` is a multiple of `period`."""
    return cos(position * (2 * math.pi) / period)


def period_name(
    date_col: Column, start: date = TRAINING_START, end: date = TRAINING_END
) -> Column:
    """Label a date as `historical`, `training` or `post_training`."""
    historical, training, post_training = PERIODS
    return (
        when(date_col < start, historical)
        .when(date_col <= end, training)
        .otherwise(post_training)
    )
