"""SQL equivalents of the `features` jobs."""

from tapcast.domain import CLIMATE_FEATURES as CLIMATE_COLUMNS
from tapcast.domain import (
    CLIMATE_LAGS,
    MEASURES,
    RAIN_SUMS,
    SCORING_FEATURES,
    STAT_COLUMNS,
    STUDY_LAGS,
)
from tapcast.plans import shared_sql as shared
from tapcast.plans.ingest_sql import SCENARIO_FILE_INGEST
from tapcast.plans.shared_sql import expand_template

_IN_MILLIMETRES = "* REPLACE (aquifer / 5 AS aquifer, wvrain / 21 AS wvrain)"
_SHARED_COLUMNS = ", ".join(CLIMATE_COLUMNS)
_RESPONSES = "x1 + x2 * tanh((tmax - x3) / nullif(x4, 0)) AS ftemp, 1 - x7 * (1 - exp(-x8 * rain_mean3)) AS fprecp, cm"
_MONTH_FACTORS_JOIN = "LEFT JOIN (SELECT site_id, month_no AS month, cm FROM month_factors) USING (site_id, month)"


def wetness_indices_sql(source: str, keys: str, rain_column: str) -> str:
    """Build a query that adds the `api` and `storage` wetness indices to `source`.

    Both are weighted sums of the last 256 rows, since the weights of older rainfall decay below 1e-22.
    """

    def weighted_sum(column: str, decay: str, stride: int) -> str:
        return expand_template(
            f"pow({decay}, @) * lag({column}, @, 0) OVER w",
            range(0, 16 * stride, stride),
            " + ",
        )

    window = f"WINDOW w AS (PARTITION BY {keys} ORDER BY date)"
    return f"""
    SELECT *, {weighted_sum("near_api", "0.8::DOUBLE", 16)} AS api,
        5 * (1 - exp(-0.2)) * ({weighted_sum("near_storage", "exp(-0.2)", 16)}) AS storage
    FROM (
        SELECT *, {weighted_sum("inflow", "0.8::DOUBLE", 1)} AS near_api,
            {weighted_sum("inflow", "exp(-0.2)", 1)} AS near_storage
        FROM (SELECT *, CASE WHEN row_number() OVER w = 1 THEN 0 ELSE {rain_column} END AS inflow FROM {source} {window})
        {window})
    {window}"""


def _climate_cte(
    source_query: str, keys: str, baseline_columns: tuple[str, ...] = ()
) -> str:
    """Build the `climate` CTE, which adds the shared climate features to the rows of `source_query`."""
    windows = (
        f"WINDOW w AS (PARTITION BY {keys} ORDER BY date), s AS (PARTITION BY {keys})"
    )
    impute_template = "coalesce(@, avg(@) OVER s) AS @"
    sum_exprs = [
        f"0 * aquifer + {expand_template('lag(aquifer, @) OVER w', range(1, window_size), ' + ')} AS {name}"
        for name, window_size in RAIN_SUMS.items()
    ]
    lag_exprs = [
        f"CASE WHEN count(*) OVER s > {lag} THEN coalesce(lag({col}, {lag}) OVER w, first_value({col}) OVER w) END"
        f" AS {name}"
        for name, (col, lag) in CLIMATE_LAGS.items()
    ]
    return f"""summed AS (SELECT *, {", ".join(sum_exprs)} FROM ({source_query}) {windows}),
    filled AS (
        SELECT * REPLACE ({expand_template(impute_template, (*MEASURES, *RAIN_SUMS, *baseline_columns))}) FROM summed {windows}
        QUALIFY {expand_template("count(summed.@) OVER s > 0", MEASURES, " AND ")}),
    climate AS (
        SELECT *, {", ".join(lag_exprs)}, dayofyear(date)::INT AS doy, month(date)::INT AS month,
            day(last_day(date))::INT AS mday, (isodow(date) - 1)::INT AS wday,
            [4, 4, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4][month(date)] AS season,
            (date IN (SELECT holiday_date FROM holidays))::INT AS is_holiday,
            cos(2 * pi() * day_of_year / 365) AS ancyc,
            coalesce((kerburnrain + lag(kerburnrain) OVER w + lag(kerburnrain, 2) OVER w) / 3, 0) AS rain_mean3
        FROM ({wetness_indices_sql("filled", keys, "aquifer")}) {windows})"""


CLIMATE_FEATURES = f"""
WITH {shared.UPLOAD_DAYS}, {_climate_cte(f"SELECT {_IN_MILLIMETRES} FROM upload_days", "upload_id")}
SELECT upload_id, date, {_SHARED_COLUMNS} FROM climate"""

WETNESS_INDICES = f"""
WITH {shared.REPLICATE_DAYS},
rainy AS (
    SELECT scenario, replicate, date,
        coalesce(aquifer / 5, avg(aquifer / 5) OVER (PARTITION BY scenario, replicate)) AS rain
    FROM replicate_days QUALIFY rain IS NOT NULL)
SELECT scenario, replicate, date, rain, api, storage FROM ({wetness_indices_sql("rainy", "scenario, replicate", "rain")})"""

SITE_WEATHER_RESPONSE = f"""
WITH {shared.REPLICATE_DAYS},
smoothed AS (
    SELECT *, month(date) AS month,
        CASE WHEN count(kerburnrain) OVER w = 3 THEN avg(kerburnrain) OVER w ELSE 0 END AS rain_mean3
    FROM replicate_days WINDOW w AS (PARTITION BY scenario, replicate ORDER BY date ROWS 2 PRECEDING))
SELECT scenario, replicate, site_id, date, rain_mean3, {_RESPONSES}
FROM smoothed JOIN sites USING (area_id) {_MONTH_FACTORS_JOIN}"""

INFERENCE_FEATURE_PREP = f"""
WITH {shared.UPLOAD_DAYS}, {shared.DEMAND_SHEETS}, {shared.RESTRICTION_LEVELS},
{_climate_cte(f"SELECT {_IN_MILLIMETRES} FROM upload_days", "upload_id", STAT_COLUMNS)}
SELECT upload_id, site_id, date, {_SHARED_COLUMNS}, {_RESPONSES}, {shared.SLOT_STAT} AS stat,
    coalesce(level, 0) AS restriction_level, coalesce({shared.SLOT_DEMAND}, 0) AS demand,
    {shared.SLOT_DEMAND} IS NOT NULL AS is_observed
FROM climate JOIN sites USING (area_id) {_MONTH_FACTORS_JOIN}
LEFT JOIN levels USING (date) LEFT JOIN sheets USING (area_id, date)
WHERE date > DATE '2024-08-31'"""

SCENARIO_FEATURES = f"""
WITH {shared.REPLICATE_DAYS}, {shared.RESTRICTION_LEVELS},
{_climate_cte(f"SELECT {_IN_MILLIMETRES} FROM replicate_days", "scenario, replicate", STAT_COLUMNS)}
SELECT scenario, replicate, site_id, date, {_SHARED_COLUMNS}, {_RESPONSES}, {shared.SLOT_STAT} AS stat,
    coalesce(level, 0) AS restriction_level
FROM climate JOIN sites USING (area_id) {_MONTH_FACTORS_JOIN} LEFT JOIN levels USING (date)"""

_FILE_DAYS = f"SELECT {_IN_MILLIMETRES} FROM (SELECT DISTINCT * EXCLUDE (site_label, stat) FROM parsed)"

SCENARIO_FILE_PREP = f"""
WITH parsed AS ({SCENARIO_FILE_INGEST}), {shared.RESTRICTION_LEVELS}, {_climate_cte(_FILE_DAYS, "object_key, replicate")}
SELECT object_key, scenario, replicate, site_id, date, {_SHARED_COLUMNS}, {_RESPONSES},
    coalesce(stat, avg(stat) OVER (PARTITION BY object_key, replicate, site_id)) AS stat,
    coalesce(level, 0) AS restriction_level
FROM climate
JOIN (SELECT object_key, replicate, date, site_label, stat FROM parsed) USING (object_key, replicate, date)
JOIN sites ON site_label = regexp_replace(site_name, '[()]', '', 'g') {_MONTH_FACTORS_JOIN} LEFT JOIN levels USING (date)"""

_FILL_TEMPLATE = """coalesce(last_value(@ IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
    first_value(@ IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS @"""
_TRAINING_DAYS = (
    "SELECT *, obs_date AS date, dayofyear(obs_date) AS day_of_year FROM site_days"
)

TRAINING_FEATURES = f"""
WITH {shared.SITE_DAYS}, {_climate_cte(_TRAINING_DAYS, "site_id", ("stat",))},
lagged AS (
    SELECT site_id, obs_date, {_SHARED_COLUMNS}, {_RESPONSES}, stat,
        coalesce(restriction_level, 0) AS restriction_level, demand,
        {", ".join(f"lag({col}, {lag}) OVER w AS {name}" for name, (col, lag) in STUDY_LAGS.items())}
    FROM climate JOIN sites USING (site_id) {_MONTH_FACTORS_JOIN} WINDOW w AS (PARTITION BY site_id ORDER BY obs_date))
SELECT site_id, obs_date, {", ".join(SCORING_FEATURES)}, {expand_template(_FILL_TEMPLATE, STUDY_LAGS)}, demand
FROM lagged WINDOW w AS (PARTITION BY site_id ORDER BY obs_date)"""
