"""SQL equivalent of the greedy blend, the only `learners` job that does not fit a model."""

from tapcast.plans.shared_sql import SITE_DAYS, expand_template

_DEMAND_LAG_TEMPLATE = "max(demand) OVER (PARTITION BY site_id ORDER BY day_no RANGE BETWEEN @ PRECEDING AND @ PRECEDING) AS d@"


def _greedy_step_sql(previous_cte: str) -> str:
    """Build a query that picks each site's lowest-MSE blend from `previous_cte` and its one-member extensions."""
    return f"""
    SELECT * FROM (
        SELECT * FROM {previous_cte} UNION ALL
        SELECT site_id, picks, w1, w7, w14, avg(pow(demand - (w1 * d1 + w7 * d7 + w14 * d14), 2)) AS mse
        FROM (
            SELECT site_id, list_append(b.picks, added) AS picks,
                {expand_template("(b.w@ + (added = @)::INT) / (b.w1 + b.w7 + b.w14 + 1) AS w@", (1, 7, 14))}
            FROM (SELECT *, unnest([1, 7, 14]) AS added FROM {previous_cte}) b WHERE NOT list_contains(b.picks, added))
        JOIN days USING (site_id) GROUP BY 1, 2, 3, 4, 5)
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY mse, picks) = 1"""


GREEDY_BLEND = f"""
WITH {SITE_DAYS},
days AS MATERIALIZED (
    SELECT site_id, demand, {expand_template(_DEMAND_LAG_TEMPLATE, (1, 7, 14))}
    FROM (SELECT *, obs_date - DATE '1970-01-01' AS day_no FROM site_days) QUALIFY demand + d1 + d7 + d14 IS NOT NULL),
unpicked AS (
    SELECT DISTINCT site_id, []::INT[] AS picks, {expand_template("0::DOUBLE AS w@", (1, 7, 14))}, 'inf'::DOUBLE AS mse FROM days),
one AS MATERIALIZED ({_greedy_step_sql("unpicked")}),
two AS MATERIALIZED ({_greedy_step_sql("one")}),
three AS ({_greedy_step_sql("two")})
SELECT site_id, 'demand_' || back AS member, weight, list_position(picks, back) AS pick_no, n_days,
    sqrt(mse) AS blend_rmse
FROM (SELECT *, unnest([1, 7, 14]) AS back, unnest([w1, w7, w14]) AS weight FROM three)
JOIN (SELECT site_id, count(*) AS n_days FROM days GROUP BY 1) USING (site_id)"""
