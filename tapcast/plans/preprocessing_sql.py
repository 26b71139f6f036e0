"""SQL equivalents of the `preprocessing` jobs. The PCA projection has no SQL equivalent."""

from tapcast.domain import NUMERIC_COLUMNS
from tapcast.plans.shared_sql import (
    SITE_DAYS,
    expand_template,
    outlier_flags_cte,
    unpivot_sql,
)

_DAYS = f"""{SITE_DAYS},
days AS (
    SELECT *, month(obs_date) AS month_value, isodow(obs_date) - 1 AS weekday_value,
        restriction_level AS restriction_value,
        row_number() OVER (s ORDER BY obs_date) <= 4 * count(*) OVER s // 5 AS is_fit
    FROM site_days WINDOW s AS (PARTITION BY site_id)),
fitting AS (SELECT * FROM days WHERE is_fit)"""

_ENCODED = f"""{_DAYS},
cells AS (
    SELECT site_id, obs_date, is_fit, unnest([1, 2, 3]) AS variable,
        unnest([restriction_value, month_value, weekday_value]) AS value
    FROM days),
vocabulary AS (
    SELECT site_id, variable, value,
        (row_number() OVER (PARTITION BY site_id ORDER BY variable, value) - 1)::INT AS place,
        (row_number() OVER (PARTITION BY site_id, variable ORDER BY value))::INT AS code
    FROM cells WHERE is_fit AND value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 30),
encoded AS (SELECT * FROM cells LEFT JOIN vocabulary USING (site_id, variable, value))"""

IMPUTE_WITH_INDICATOR = f"""
WITH {_DAYS}
SELECT site_id, obs_date, is_fit, {expand_template("coalesce(@, median_@) AS @", NUMERIC_COLUMNS)},
    {expand_template("days.@ IS NULL AS @_missing", NUMERIC_COLUMNS)},
    coalesce(restriction_level::VARCHAR, 'unknown') AS restriction_category
FROM days
LEFT JOIN (SELECT site_id, {expand_template("median(@) AS median_@", NUMERIC_COLUMNS)} FROM fitting GROUP BY 1) USING (site_id)"""

_MOMENTS = expand_template(
    "avg(@) AS mean_@, if(count(DISTINCT @) > 1, stddev_pop(@), 1) AS deviation_@",
    NUMERIC_COLUMNS,
)

STANDARD_SCALING = f"""
WITH {_DAYS}
SELECT site_id, obs_date, is_fit, {expand_template("(@ - mean_@) / deviation_@ AS @", NUMERIC_COLUMNS)}
FROM days LEFT JOIN (SELECT site_id, {_MOMENTS} FROM fitting GROUP BY 1) USING (site_id)"""

ONE_HOT_ENCODING = f"""
WITH {_ENCODED}
SELECT site_id, obs_date, (SELECT count(*) FROM vocabulary v WHERE v.site_id = encoded.site_id)::INT AS width,
    coalesce(list(place ORDER BY place) FILTER (WHERE place IS NOT NULL), []) AS hot_positions
FROM encoded GROUP BY 1, 2"""

ORDINAL_ENCODING = f"""
WITH {_ENCODED}
SELECT site_id, obs_date, codes[1] AS restriction_code, codes[2] AS month_code, codes[3] AS weekday_code
FROM (SELECT site_id, obs_date, list(coalesce(code, 0) ORDER BY variable) AS codes FROM encoded GROUP BY 1, 2)"""

QUANTILE_EXTREMES = f"""
WITH {_DAYS}, {outlier_flags_cte(unpivot_sql("fitting", NUMERIC_COLUMNS))},
extreme AS (SELECT DISTINCT site_id, column_name, true AS is_extreme FROM judged WHERE is_outlier),
shares AS (
    SELECT DISTINCT site_id, column_name, value,
        cume_dist() OVER (PARTITION BY site_id, column_name ORDER BY value) AS share
    FROM judged WHERE value IS NOT NULL),
ranked AS (
    SELECT site_id, obs_date, column_name, is_extreme,
        if(is_extreme AND value IS NOT NULL, coalesce(share, 0), value) AS result
    FROM ({unpivot_sql("days", NUMERIC_COLUMNS)}) ASOF LEFT JOIN shares USING (site_id, column_name, value)
    LEFT JOIN extreme USING (site_id, column_name))
SELECT site_id, obs_date, {expand_template("max(result) FILTER (WHERE column_name = '@') AS @", NUMERIC_COLUMNS)},
    flatten([{expand_template("if(bool_or(is_extreme AND column_name = '@'), ['@'], [])", NUMERIC_COLUMNS)}]) AS ranked_columns
FROM ranked GROUP BY 1, 2"""
