-- Winning scored lead per customer tax id on 2024-06-30 (before the tier filter).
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
), cand AS (
  SELECT s.lead_id, s.propensity_score, s.lead_tier, s.model_version, l.customer_id, c.cpf_cnpj
  FROM staged s
  JOIN dim_leads l ON l.lead_id = s.lead_id AND l.partition_date = DATE '2024-06-29'
  JOIN dim_customers c ON c.customer_id = l.customer_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cpf_cnpj
                               ORDER BY propensity_score DESC, lead_id, model_version NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY cpf_cnpj) AS n_candidates
  FROM cand
)
SELECT cpf_cnpj, lead_id, customer_id, propensity_score, lead_tier, model_version, n_candidates
FROM ranked WHERE rn = 1
