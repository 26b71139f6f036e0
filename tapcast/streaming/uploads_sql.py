"""SQL equivalent of the final output of the feature stream in `uploads`."""

from tapcast.plans.features_sql import INFERENCE_FEATURE_PREP

UPLOAD_FEATURE_STREAM = f"""
SELECT area_id, prepared.*
FROM ({INFERENCE_FEATURE_PREP}) prepared
JOIN (SELECT DISTINCT upload_id, area_id, uploaded_at, file_key FROM climate_days) USING (upload_id)
WHERE starts_with(file_key, 'uploads/')
QUALIFY rank() OVER (PARTITION BY area_id ORDER BY uploaded_at DESC, upload_id DESC) = 1"""
