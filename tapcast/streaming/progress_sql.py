"""SQL equivalent of the final output of the `progress` stream."""

SCORING_PROGRESS_STREAM = """
WITH files AS (
    SELECT object_key, unnest(['input', 'output', 'chunk', 'result']) AS kind, unnest([
        regexp_extract(object_key, '^Simulation/([^/]+)/[^/]+/[^/]+[.]csv$', 1),
        regexp_extract(object_key, '^TransformedOutputs/Simulation/([^/]+)/[^/]+/[^/]+[.]csv$', 1),
        regexp_extract(object_key, '^TransformedOutputs/Simulation/([^/]+)/[^/]+/[^/]+[.]csv[.]out$', 1),
        regexp_extract(object_key, '^Simulation/results/([^/]+)_full_results[.]csv$', 1)]) AS scenario,
        ('TransformedOutputs/' || object_key) IN (SELECT object_key FROM bucket_objects) AS has_output
    FROM (SELECT DISTINCT object_key FROM bucket_objects))
SELECT scenario, count(*) FILTER (WHERE kind = 'input') AS n_inputs,
    count(*) FILTER (WHERE kind = 'input' AND has_output) AS n_scored,
    count(*) FILTER (WHERE kind = 'chunk') AS n_chunks,
    CASE WHEN bool_or(kind = 'result') THEN 'consolidated' WHEN n_inputs > 0 AND n_scored = n_inputs THEN 'ready'
        WHEN n_scored + n_chunks > 0 THEN 'scoring' ELSE 'waiting' END AS state
FROM files WHERE scenario <> '' GROUP BY 1"""
