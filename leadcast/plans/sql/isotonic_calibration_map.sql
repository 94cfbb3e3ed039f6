-- Isotonic calibration map of model gbt-2024.06.1 on 2024-06-30, by the min-max formula:
-- f(i) = max over j <= i of min over k >= i of (converters in scores j..k) / (rows in scores j..k).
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
), pts AS (
  SELECT score, count(*) AS n, sum(label) AS p FROM scored GROUP BY score
), ord AS (
  SELECT score, n, p, row_number() OVER (ORDER BY score) AS i,
         sum(n) OVER (ORDER BY score) AS cn, sum(p) OVER (ORDER BY score) AS cp
  FROM pts
), pairs AS (
  SELECT a.i AS j, b.i AS k, (b.cp - a.cp + a.p) / (b.cn - a.cn + a.n) AS m
  FROM ord a JOIN ord b ON b.i >= a.i
), tails AS (
  SELECT j, k, min(m) OVER (PARTITION BY j ORDER BY k DESC ROWS UNBOUNDED PRECEDING) AS tail_min FROM pairs
), fitted AS (
  SELECT k AS i, max(tail_min) AS calibrated_score FROM tails GROUP BY k
)
SELECT o.score AS propensity_score, o.n AS n_leads, CAST(o.p AS BIGINT) AS n_converters, f.calibrated_score
FROM ord o JOIN fitted f ON f.i = o.i
