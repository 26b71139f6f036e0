"""SQL equivalents of the `diagnostics` jobs that do not require regression."""

from tapcast.plans.features_sql import wetness_indices_sql
from tapcast.plans.shared_sql import SITE_DAYS, unpivot_sql

_SERIES = f"""{SITE_DAYS},
rainy AS (
    SELECT *, obs_date AS date, coalesce(aquifer, avg(aquifer) OVER (PARTITION BY site_id)) AS rain FROM site_days),
wet AS ({wetness_indices_sql("rainy", "site_id", "rain")}),
series AS (
    SELECT site_id, column_name AS variable, value,
        row_number() OVER (PARTITION BY site_id, column_name ORDER BY obs_date) AS t
    FROM ({unpivot_sql("wet", ["demand", "tmax", "sun", "pe", "aquifer", "api", "storage"])}) WHERE value IS NOT NULL)"""


def _centred_cte(source: str, min_length: int) -> str:
    return f"""centred AS (
        SELECT site_id, variable, t, value - avg(value) OVER s AS e, count(*) OVER s AS n FROM {source}
        WINDOW s AS (PARTITION BY site_id, variable)
        QUALIFY n >= {min_length} AND min(value) OVER s < max(value) OVER s)"""


def _lag_product_sums(source: str, max_lag: str) -> str:
    return f"""
        SELECT a.site_id, a.variable, a.n, k, sum(a.e * b.e) AS s
        FROM (SELECT *, unnest(generate_series(0, {max_lag})) AS k FROM {source}) a
        JOIN centred b ON a.site_id = b.site_id AND a.variable = b.variable AND a.t - k = b.t GROUP BY 1, 2, 3, 4"""


AUTOCORRELATION = f"""
WITH {_SERIES},
changes AS (
    SELECT * REPLACE (value - lag(value) OVER (PARTITION BY site_id, variable ORDER BY t) AS value)
    FROM series QUALIFY t > 1),
{_centred_cte("changes", 31)}
SELECT site_id, variable, k::INT AS lag, n AS m,
    s / first_value(s) OVER (PARTITION BY site_id, variable ORDER BY k) AS acf
FROM ({_lag_product_sums("centred", "30")})"""

KPSS_TEST = f"""
WITH {_SERIES}, {_centred_cte("series", 20)},
widths AS (
    SELECT site_id, variable,
        least(n - 1, floor(1.1447 * cbrt(pow(sum(2 * k * s) / sum(if(k = 0, s, 2 * s)), 2) * n)))::INT AS bandwidth
    FROM ({_lag_product_sums("centred", "floor(pow(n, 2 / 9))::INT")}) GROUP BY site_id, variable, n),
long_run AS (
    SELECT site_id, variable, n, bandwidth, sum(if(k = 0, s, 2 * (1 - k / (bandwidth + 1)) * s)) / n AS v
    FROM ({_lag_product_sums("centred JOIN widths USING (site_id, variable)", "bandwidth")})
    JOIN widths USING (site_id, variable) GROUP BY 1, 2, 3, 4),
walks AS (
    SELECT site_id, variable, sum(walk * walk) AS squares
    FROM (SELECT *, sum(e) OVER (PARTITION BY site_id, variable ORDER BY t) AS walk FROM centred) GROUP BY 1, 2)
SELECT site_id, variable, n, bandwidth, squares / (n * n * v) AS statistic,
    CASE WHEN statistic <= 0.347 THEN 0.1
        WHEN statistic <= 0.463 THEN 0.1 - 0.05 * (statistic - 0.347) / (0.463 - 0.347)
        WHEN statistic <= 0.574 THEN 0.05 - 0.025 * (statistic - 0.463) / (0.574 - 0.463)
        WHEN statistic <= 0.739 THEN 0.025 - 0.015 * (statistic - 0.574) / (0.739 - 0.574)
        ELSE 0.01 END AS p_value
FROM long_run JOIN walks USING (site_id, variable)"""
