"""Reference SQL for the deterministic jobs in `splits`."""

from tapcast.plans.shared_sql import SITE_DAYS

_DATE_SPLIT = f"{SITE_DAYS}, sides AS (SELECT *, if(year(obs_date) < 2020, 'train', 'test') AS split FROM site_days)"

TIME_SPLIT = f"""
WITH {_DATE_SPLIT}
SELECT site_id, obs_date, row_no, if(row_no <= floor(0.7::DOUBLE * n), 'train', 'test') AS split_70,
    if(row_no <= floor(0.8::DOUBLE * n), 'train', 'test') AS split_80, split AS split_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY obs_date) AS row_no,
        count(*) OVER (PARTITION BY site_id) AS n
    FROM sides)"""

DRIFT_REPORT = f"""
WITH {_DATE_SPLIT},
figures AS (
    SELECT site_id, split, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date,
        avg(demand) AS demand_mean, stddev_samp(demand) AS demand_std, count(*) - count(demand) AS demand_nulls,
        avg(restriction_level) AS level_mean, count(*) FILTER (WHERE restriction_level > 1) AS restricted_days,
        100 * restricted_days / n_rows AS restricted_pct,
        avg(demand) FILTER (WHERE restriction_level <= 1) AS unrestricted_mean
    FROM sides GROUP BY 1, 2)
SELECT a.*, abs(a.unrestricted_mean - b.unrestricted_mean) AS unrestricted_shift
FROM figures a LEFT JOIN figures b ON a.site_id = b.site_id AND a.split <> b.split"""

RESTRICTION_DISTRIBUTION = f"""
WITH {_DATE_SPLIT}
SELECT site_id, split, restriction_level, count(*) AS n_days, 100 * count(*) / max(n) AS share_pct
FROM (SELECT *, count(*) OVER (PARTITION BY site_id, split) AS n FROM sides)
WHERE restriction_level IS NOT NULL GROUP BY 1, 2, 3"""
