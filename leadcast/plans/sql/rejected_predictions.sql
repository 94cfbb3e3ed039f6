-- Prediction documents that can never pass staging, verbatim, with the first check each fails.
WITH docs AS (
  SELECT prediction, CASE WHEN json_valid(prediction) THEN prediction END AS doc FROM propensity_predictions
), fields AS (
  SELECT prediction, json_extract_string(doc, '$.lead_id') AS lead_id,
         CASE WHEN regexp_matches(json_extract_string(doc, '$.score'), '^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(json_extract_string(doc, '$.score') AS DOUBLE) END AS raw_score,
         json_extract_string(doc, '$.model_version') AS model_version,
         TRY_CAST(json_extract_string(doc, '$.score_timestamp') AS TIMESTAMPTZ) AS scored_at
  FROM docs
)
, checked AS (
  SELECT prediction,
         CASE WHEN lead_id IS NULL THEN 'missing lead_id'
              WHEN raw_score IS NULL THEN 'missing or non-numeric score'
              WHEN NOT (raw_score BETWEEN -0.01 AND 1.01) THEN 'score outside [-0.01, 1.01]'
              WHEN scored_at IS NULL THEN 'missing or unparseable score_timestamp' END AS reason
  FROM fields
)
SELECT prediction, reason FROM checked WHERE reason IS NOT NULL
