"""Reference SQL for the exact (non-approximate) jobs in `profiles`."""

from tapcast.domain import NUMERIC_COLUMNS, PREDICTORS
from tapcast.plans.shared_sql import (
    SITE_DAYS,
    TRAINING_FILES,
    day,
    outlier_flags_cte,
    unpivot_sql,
    number,
)

_CELLS = f"""{TRAINING_FILES},
file_columns AS (
    SELECT object_key, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no
    FROM training_files),
file_lines AS (SELECT object_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM training_files),
cells AS (
    SELECT *, lower(cell) IN ('', 'nan') AS is_missing, {number("cell")} AS number, {day("cell")} AS date
    FROM (
        SELECT *, if(line IS NULL, NULL, trim(split_part(line, ',', column_no), ' ')) AS cell
        FROM file_columns LEFT JOIN file_lines USING (object_key)))"""

DATASET_SUMMARY = f"""
WITH {_CELLS},
different AS (
    SELECT object_key, count(DISTINCT texts) AS n_different
    FROM (SELECT object_key, list(cell ORDER BY column_no) AS texts FROM cells GROUP BY object_key, line_no) GROUP BY 1)
SELECT object_key, count(DISTINCT line_no) AS n_rows, max(column_no) AS n_columns,
    100 * (n_rows - max(n_different)) / nullif(n_rows, 0) AS duplicate_pct, 100 * avg(is_missing::INT) AS missing_pct,
    100 * avg((number IS NULL)::INT)
        FILTER (WHERE cell IS NOT NULL AND column_name NOT IN ('Date', 'Estimated', 'Remark')) AS invalid_pct
FROM cells JOIN different USING (object_key) GROUP BY 1"""

COLUMN_ROLES = f"""
WITH {_CELLS}
SELECT object_key, column_no, column_name, count(*) FILTER (WHERE NOT is_missing) AS n_present,
    count(DISTINCT cell) FILTER (WHERE NOT is_missing) AS n_distinct, count(number) AS n_numbers,
    count(date) AS n_dates,
    CASE WHEN n_present = 0 THEN 'empty' WHEN 100 * n_dates > 95 * n_present THEN 'datetime'
        WHEN n_distinct = 2 THEN 'binary' WHEN n_distinct <= 10 AND n_present >= 100 THEN 'categorical'
        WHEN 100 * n_numbers > if(n_distinct > 50, 50, 95) * n_present THEN 'numeric'
        WHEN n_distinct > 50 THEN 'text' ELSE 'categorical' END AS role
FROM cells GROUP BY 1, 2, 3"""

MISSING_VALUE_REPORT = f"""
WITH {_CELLS}
SELECT *, (row_number() OVER (PARTITION BY object_key ORDER BY missing_pct DESC, invalid_pct DESC, column_no))::INT
    AS worst_rank
FROM (
    SELECT object_key, column_no, column_name, 100 * avg(is_missing::INT) AS missing_pct,
        100 * avg((CASE WHEN column_name = 'Date' THEN date IS NULL
            WHEN column_name IN ('Estimated', 'Remark') THEN is_missing ELSE number IS NULL END)::INT) AS invalid_pct
    FROM cells WHERE cell IS NOT NULL GROUP BY 1, 2, 3)"""

FEATURE_AVAILABILITY = f"""
WITH {_CELLS},
expected AS (
    SELECT object_key, header, unnest(range(1, 19))::INT AS expected_no,
        unnest(['doy', 'month', 'mday', 'wday', 'Season', 'is_holiday', 'Tmax', 'Sun', 'PE', 'Aquifer', 'API',
            'storage', 'Restriction level', site_label || ' fTemp', site_label || ' fPrecp', site_label || ' cm',
            site_label || ' stat', site_label]) AS column_name
    FROM training_files)
SELECT e.object_key, expected_no, e.column_name, list_contains(header, e.column_name) AS is_present,
    count(*) FILTER (WHERE NOT is_missing) AS n_present
FROM expected e LEFT JOIN cells c ON c.object_key = e.object_key AND column_no = list_position(header, e.column_name)
GROUP BY 1, 2, 3, 4"""

_SUMMARY_AGGREGATES = (
    "avg(value) AS mean, median(value) AS median, min(value) AS min, max(value) AS max"
)
_DEMAND = f"{SITE_DAYS}, {outlier_flags_cte(unpivot_sql('site_days', ['demand']))}"

DESCRIPTIVE_STATS = f"""
WITH {SITE_DAYS}, {outlier_flags_cte(unpivot_sql("site_days", NUMERIC_COLUMNS))}
SELECT site_id, column_name, count(value) AS n_values, 100 * count(value) / count(*) AS numeric_pct,
    {_SUMMARY_AGGREGATES}, 100 * avg(is_outlier::INT) AS outlier_pct
FROM judged GROUP BY 1, 2"""

TARGET_PROFILE = f"""
WITH {_DEMAND}
SELECT site_id, count(*) AS n_rows, 100 * (count(*) - count(value)) / count(*) AS missing_pct,
    count(DISTINCT value) AS n_distinct, {_SUMMARY_AGGREGATES},
    CASE WHEN n_distinct > 1 THEN avg(pow(centred, 3)) / pow(stddev_pop(value), 3) END AS skew,
    CASE WHEN n_distinct > 1 THEN avg(pow(centred, 4)) / pow(stddev_pop(value), 4) END AS kurtosis,
    100 * avg(is_outlier::INT) AS outlier_pct
FROM (SELECT *, value - avg(value) OVER (PARTITION BY site_id) AS centred FROM judged) GROUP BY 1"""

ROBUST_OUTLIERS = f"""
WITH {SITE_DAYS}, {outlier_flags_cte(unpivot_sql("site_days", ["demand", *NUMERIC_COLUMNS]))}
SELECT site_id, obs_date, column_name, value, median, robust_std FROM judged WHERE is_outlier"""

TARGET_HISTOGRAM = f"""
WITH {_DEMAND},
usual AS (SELECT site_id, min(value) AS lo, max(value) AS hi FROM judged WHERE NOT is_outlier GROUP BY 1)
SELECT site_id,
    (CASE WHEN is_outlier THEN if(value < median, -1, 20) WHEN lo = hi THEN 0
        ELSE least(19, floor(20 * (value - lo) / (hi - lo))) END)::INT AS bin_no,
    count(*) AS n_days, avg(value) AS mean_demand, min(value) AS min_demand, max(value) AS max_demand
FROM judged LEFT JOIN usual USING (site_id) WHERE value IS NOT NULL GROUP BY 1, 2"""

CORRELATION_MATRIX = f"""
WITH {SITE_DAYS}, cells AS ({unpivot_sql("site_days", ["demand", *PREDICTORS])})
SELECT site_id, a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
    CASE WHEN count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1
        THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b USING (site_id, obs_date) WHERE a.column_name < b.column_name GROUP BY 1, 2, 3"""
