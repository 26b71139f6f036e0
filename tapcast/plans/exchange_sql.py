"""SQL equivalents of the `exchange` jobs."""

from tapcast.domain import SLOTS
from tapcast.plans import shared_sql as shared
from tapcast.plans.features_sql import INFERENCE_FEATURE_PREP, SCENARIO_FEATURES
from tapcast.plans.ingest_sql import UPLOAD_CHECKS
from tapcast.plans.predictions_sql import FORECAST_CONSOLIDATION
from tapcast.plans.shared_sql import expand_template, number

_HAS_RESULT = "('Simulation/results/' || scenario || '_full_results.csv') IN (SELECT object_key FROM bucket_objects)"

_MERGED_CHUNKS = rf"""chunks AS (
    SELECT object_key, split_part(object_key, '/', 3) AS scenario, split_part(object_key, '/', 4) AS site_key,
        regexp_extract(object_key, '_(\d+)\.csv\.out$', 1)::INT AS chunk_no, {shared.NON_BLANK_LINES} AS lines
    FROM bucket_objects
    WHERE regexp_full_match(object_key, 'TransformedOutputs/Simulation/[^/]+/[^/]+/[^/]+_\d+\.csv\.out')),
merged AS (
    SELECT scenario, site_key,
        row_number() OVER (PARTITION BY scenario, site_key ORDER BY chunk_no, object_key, line_no) - 1 AS position,
        chunk_no, {number("line")} AS prediction
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM chunks))"""

_NUMBERED_DAYS = f"""{shared.REPLICATE_DAYS},
numbered AS (
    SELECT scenario, area_id, replicate, date,
        row_number() OVER (PARTITION BY scenario ORDER BY replicate, date) - 1 AS position
    FROM replicate_days)"""

SCORING_CHUNK_EXPORT = f"""
SELECT scenario, site_id, (place // 5000)::INT AS chunk_no, count(*) AS n_rows,
    arg_min(replicate, place) AS first_replicate, arg_min(date, place) AS first_date,
    arg_max(replicate, place) AS last_replicate, arg_max(date, place) AS last_date, sum(api) AS api_sum
FROM (
    SELECT *, row_number() OVER (PARTITION BY scenario, site_id ORDER BY replicate, date) - 1 AS place
    FROM ({SCENARIO_FEATURES}) WHERE contains(scenario, 'Final_'))
GROUP BY 1, 2, 3"""

PREDICTION_CHUNK_MERGE = f"WITH {_MERGED_CHUNKS} SELECT * FROM merged"

PREDICTION_KEY_ATTACH = f"""
WITH {_MERGED_CHUNKS}, {_NUMBERED_DAYS}
SELECT scenario, site_key, position, replicate, date, prediction,
    CASE WHEN chunk_no IS NULL THEN 'no_prediction' WHEN date IS NULL THEN 'no_key' ELSE 'matched' END AS status
FROM (SELECT * FROM numbered JOIN (SELECT DISTINCT scenario, site_key FROM chunks) USING (scenario))
FULL JOIN merged USING (scenario, site_key, position)"""

SCENARIO_RESULT_CONSOLIDATION = f"""
WITH {_MERGED_CHUNKS}, {_NUMBERED_DAYS},
scored AS (
    SELECT DISTINCT scenario, site_key, area_id, slot
    FROM chunks JOIN sites ON site_key = regexp_replace(site_name, '[() ]', '', 'g'))
SELECT scenario, area_id, replicate, date, {expand_template("max(prediction) FILTER (WHERE slot = @) AS site_@", SLOTS)}
FROM numbered JOIN scored USING (scenario, area_id) LEFT JOIN merged USING (scenario, site_key, position)
WHERE NOT ({_HAS_RESULT}) GROUP BY 1, 2, 3, 4"""

UPLOAD_SCORING_EXCHANGE = f"""
WITH answers AS (
    SELECT replace(object_key, '/InferenceData/', '/Simulation/InferenceData/') AS object_key, body_text
    FROM delivered_files WHERE starts_with(object_key, 'TransformedOutputs/InferenceData/')),
{_MERGED_CHUNKS.replace("bucket_objects", "answers")},
inputs AS (
    SELECT area_id, upload_id, site_id, date, translate(site_name, '() ', '') AS site_key,
        row_number() OVER (PARTITION BY site_id ORDER BY date) - 1 AS position
    FROM ({INFERENCE_FEATURE_PREP}) JOIN ({UPLOAD_CHECKS}) USING (upload_id) JOIN sites USING (area_id, site_id)
    WHERE is_current AND site_key IN (SELECT site_key FROM merged)),
history AS (
    SELECT site_id, period_name, date_text, prediction, restriction_level FROM stored_predictions
    WHERE period_name <> 'post_training' AND site_id IN (SELECT site_id FROM inputs) UNION ALL
    SELECT site_id, 'post_training', date::VARCHAR, prediction, NULL
    FROM inputs LEFT JOIN merged USING (site_key, position))
SELECT area_id, upload_id, date, {expand_template("site_@", SLOTS)}
FROM ({FORECAST_CONSOLIDATION.replace("stored_predictions", "history")})
JOIN (SELECT DISTINCT area_id, upload_id FROM inputs) USING (area_id)"""

PENDING_SCORING_WORK = """
SELECT split_part(object_key, '/', 3) AS site_key, count(*) AS n_inputs, count(*) FILTER (WHERE done) AS n_done,
    count(*) FILTER (WHERE NOT done) AS n_pending,
    coalesce(list(object_key ORDER BY object_key) FILTER (WHERE NOT done), []) AS pending_keys
FROM (
    SELECT object_key, ('TransformedOutputs/' || object_key) IN (SELECT object_key FROM bucket_objects) AS done
    FROM bucket_objects
    WHERE regexp_full_match(object_key, 'Simulation/[^/]+/[^/]+/[^/]+[.]csv') AND contains(object_key, 'Final_'))
GROUP BY 1"""

SCENARIO_INVENTORY = f"""
WITH {shared.REPLICATE_DAYS}
SELECT scenario, area_id, count(DISTINCT replicate) AS n_replicates, count(*) AS n_days,
    min(date) AS first_date, max(date) AS last_date, {_HAS_RESULT} AS has_result
FROM replicate_days GROUP BY 1, 2"""
