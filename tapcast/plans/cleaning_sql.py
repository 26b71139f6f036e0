"""SQL equivalents of the `cleaning` jobs."""

from tapcast.domain import MEASURES, PREDICTORS, STAT_COLUMNS
from tapcast.plans import shared_sql as shared
from tapcast.plans.shared_sql import expand_template

SPARSE_COLUMN_CLEANUP = f"""
WITH {shared.UPLOAD_DAYS},
sparse AS (SELECT upload_id, {expand_template("2 * count(@) <= count(*) AS drop_@", MEASURES)} FROM upload_days GROUP BY 1)
SELECT upload_id, date, {expand_template("CASE WHEN NOT drop_@ THEN @ END AS @", MEASURES)},
    flatten([{expand_template("CASE WHEN drop_@ THEN ['@'] ELSE [] END", MEASURES)}]) AS dropped_columns
FROM upload_days JOIN sparse USING (upload_id) WHERE {expand_template("(drop_@ OR @ IS NOT NULL)", MEASURES, " AND ")}"""

_FILLED_COLUMNS = (*PREDICTORS, "demand")
_FILL_TEMPLATE = "coalesce(last_value(@ IGNORE NULLS) OVER earlier, first_value(@ IGNORE NULLS) OVER later) AS new_@"

FORWARD_BACKWARD_FILL = f"""
WITH {shared.SITE_DAYS},
nearest AS (
    SELECT *, {expand_template(_FILL_TEMPLATE, _FILLED_COLUMNS)} FROM site_days
    WINDOW earlier AS (PARTITION BY site_id ORDER BY obs_date),
        later AS (PARTITION BY site_id ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT site_id, obs_date, {expand_template("new_@ AS @", _FILLED_COLUMNS)},
    {expand_template("(nearest.@ IS NULL AND new_@ IS NOT NULL)::INT", _FILLED_COLUMNS, " + ")} AS n_filled
FROM nearest"""

_UNPIVOTED_COLUMNS = expand_template(
    "SELECT upload_id, '@' AS column_name, @::DOUBLE AS x, stat_1 AS y FROM upload_days",
    ("day_of_year", *MEASURES, *STAT_COLUMNS),
    " UNION ALL ",
)

GAP_CORRELATION = f"""
WITH {shared.UPLOAD_DAYS}
SELECT upload_id, column_name, 100 * (count(*) - count(x)) / count(*) AS gap_pct, count(x + y) AS n_pairs,
    CASE WHEN count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1 THEN corr(x, y) END AS correlation
FROM ({_UNPIVOTED_COLUMNS}) GROUP BY 1, 2"""

UNRESTRICTED_DEMAND = f"""
WITH {shared.DEMAND_SHEETS}, {shared.RESTRICTION_LEVELS}
SELECT site_id, date, {shared.SLOT_DEMAND} AS demand
FROM sheets JOIN levels USING (date) JOIN sites USING (area_id) WHERE level <= 1 AND demand IS NOT NULL"""

MONTHLY_FACTOR_REFIT = f"""
WITH {shared.DEMAND_SHEETS}, {shared.RESTRICTION_LEVELS},
complete AS (
    SELECT * FROM sheets JOIN levels USING (date) WHERE level <= 1
    QUALIFY count(*) OVER (PARTITION BY area_id, year(date), month(date)) >= 28),
cells AS (
    SELECT site_id, month(date)::INT AS month_no, {shared.SLOT_DEMAND} AS demand,
        avg(demand) OVER (PARTITION BY site_id) AS site_mean
    FROM complete JOIN sites USING (area_id) WHERE demand IS NOT NULL)
SELECT site_id, month_no, count(*) AS n_days, avg(demand) / nullif(max(site_mean), 0) AS cm FROM cells GROUP BY 1, 2"""
