-- Capture curve of model gbt-2024.06.1 on 2024-06-30: shares at or above each distinct score.
WITH scored AS (
WITH staged AS (
WITH docs AS (
  SELECT CASE WHEN json_valid(prediction) THEN prediction END AS doc FROM propensity_predictions
), fields AS (
  SELECT json_extract_string(doc, '$.lead_id') AS lead_id,
         CASE WHEN regexp_matches(json_extract_string(doc, '$.score'), '^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(json_extract_string(doc, '$.score') AS DOUBLE) END AS raw_score,
         json_extract_string(doc, '$.model_version') AS model_version,
         CAST(timezone('UTC', TRY_CAST(json_extract_string(doc, '$.score_timestamp') AS TIMESTAMPTZ)) AS DATE) AS scored_on
  FROM docs
)
SELECT lead_id,
       least(1.0::DOUBLE, greatest(0.0::DOUBLE, raw_score)) AS propensity_score,
       model_version,
       scored_on AS score_date,
       CASE WHEN raw_score >= 0.42 THEN 'HOT' WHEN raw_score >= 0.18 THEN 'WARM' ELSE 'COLD' END AS lead_tier
FROM fields
WHERE scored_on = DATE '2024-06-30'
  AND lead_id IS NOT NULL AND raw_score IS NOT NULL
  AND raw_score BETWEEN -0.01 AND 1.01
)
SELECT s.lead_id, s.propensity_score AS score, l.converted AS label, s.model_version, s.lead_tier
FROM staged s JOIN leads l USING (lead_id)
  WHERE s.model_version = 'gbt-2024.06.1'
), per AS (
  SELECT score, count(*) AS n, sum(label) AS p FROM scored GROUP BY score
), cum AS (
  SELECT score, n, p, sum(n) OVER (ORDER BY score DESC) AS cum_n, sum(p) OVER (ORDER BY score DESC) AS cum_p,
         sum(n) OVER () AS total_n, sum(p) OVER () AS total_p
  FROM per
)
SELECT score AS propensity_score, n AS n_leads, CAST(p AS BIGINT) AS n_converters, CAST(cum_n AS BIGINT) AS cum_leads,
       CAST(cum_p AS BIGINT) AS cum_converters,
       CASE WHEN total_p > 0 THEN cum_p / total_p END AS capture_rate, cum_n / total_n AS contact_rate
FROM cum
