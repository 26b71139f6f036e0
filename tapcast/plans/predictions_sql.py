"""SQL equivalents of the `predictions` jobs."""

from tapcast.domain import SLOTS
from tapcast.plans import shared_sql as shared
from tapcast.plans.shared_sql import day, expand_template

_STORED_PREDICTIONS = f"""stored AS (
    SELECT site_id, period_name, {day("date_text")} AS date, prediction, restriction_level
    FROM stored_predictions WHERE date IS NOT NULL)"""

_PREDICTIONS_WITH_OBSERVED = f"""{_STORED_PREDICTIONS}, {shared.DEMAND_SHEETS},
paired AS (
    SELECT site_id, period_name, date, prediction, restriction_level, {shared.SLOT_DEMAND} AS observed,
        observed - prediction AS residual
    FROM (
        SELECT site_id, period_name, date, max(prediction) AS prediction, max(restriction_level) AS restriction_level
        FROM stored GROUP BY 1, 2, 3)
    LEFT JOIN sites USING (site_id) LEFT JOIN sheets USING (area_id, date))"""

_LATEST_PREDICTION = "first(prediction ORDER BY period DESC, prediction DESC) FILTER (WHERE slot = @ AND prediction IS NOT NULL)"

FORECAST_CONSOLIDATION = f"""
WITH {_STORED_PREDICTIONS}
SELECT area_id, date, {expand_template(f"{_LATEST_PREDICTION} AS site_@", SLOTS)}
FROM (SELECT *, list_position(['historical', 'training', 'post_training'], period_name) AS period FROM stored)
JOIN sites USING (site_id) WHERE period IS NOT NULL GROUP BY 1, 2"""

PREDICTION_HISTORY = f"WITH {_STORED_PREDICTIONS} SELECT *, count(*) OVER (PARTITION BY site_id, date) AS n_same_day FROM stored"

PREDICTED_VS_OBSERVED = f"WITH {_PREDICTIONS_WITH_OBSERVED} SELECT * FROM paired WHERE year(date) IN (2023, 2024)"

PREDICTION_ACCURACY = f"""
WITH {_PREDICTIONS_WITH_OBSERVED}
SELECT site_id, period_name, count(*) AS n_days, avg(residual * residual) AS mse, sqrt(mse) AS rmse,
    avg(abs(residual)) AS mae, CASE WHEN count(DISTINCT observed) > 1 THEN 1 - mse / var_pop(observed) END AS r2
FROM paired WHERE residual IS NOT NULL GROUP BY 1, 2"""

CALIBRATION_LINES = f"""
WITH {_PREDICTIONS_WITH_OBSERVED}
SELECT site_id, period_name, count(*) AS n_days,
    CASE WHEN count(DISTINCT observed) > 1 THEN covar_pop(prediction, observed) / var_pop(observed) END AS slope,
    avg(prediction) - slope * avg(observed) AS intercept, min(observed) AS observed_min, max(observed) AS observed_max
FROM paired WHERE residual IS NOT NULL GROUP BY 1, 2"""

SEASONAL_BIAS = f"""
WITH {_PREDICTIONS_WITH_OBSERVED}
SELECT site_id, year(date)::INT AS year_no, [4, 4, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4][month(date)] AS season,
    count(*) AS n_days, avg(observed) AS mean_observed, avg(observed - prediction) AS mean_residual,
    count(*) FILTER (WHERE prediction < observed) AS under_days
FROM (SELECT site_id, date, observed, max(prediction) AS prediction FROM paired WHERE residual IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2, 3"""
