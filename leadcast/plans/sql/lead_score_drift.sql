-- Day-over-day population stability index of staged scores per model version (10 bins, shares floored at 1e-4).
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
WHERE scored_on IS NOT NULL
  AND lead_id IS NOT NULL AND raw_score IS NOT NULL
  AND raw_score BETWEEN -0.01 AND 1.01
), binned AS (
  SELECT model_version, score_date, CAST(least(floor(propensity_score * 10), 9) AS INTEGER) AS bin FROM staged
), counts AS (
  SELECT model_version, score_date, bin, count(*) AS n FROM binned GROUP BY ALL
), days AS (
  SELECT model_version, score_date, sum(n) AS n_rows,
         lag(score_date) OVER (PARTITION BY model_version ORDER BY score_date) AS previous_date
  FROM counts GROUP BY model_version, score_date
), shares AS (
  SELECT d.model_version, d.score_date, d.previous_date, d.n_rows, b.bin,
         greatest(coalesce(c.n, 0) / d.n_rows, 1e-4) AS s
  FROM days d CROSS JOIN range(10) b(bin)
  LEFT JOIN counts c ON c.model_version IS NOT DISTINCT FROM d.model_version
                    AND c.score_date = d.score_date AND c.bin = b.bin
)
SELECT a.model_version, a.score_date, a.previous_date, CAST(a.n_rows AS BIGINT) AS n_rows,
       CASE WHEN a.previous_date IS NOT NULL THEN sum((a.s - p.s) * ln(a.s / p.s)) END AS psi
FROM shares a
LEFT JOIN shares p ON p.model_version IS NOT DISTINCT FROM a.model_version
                  AND p.score_date = a.previous_date AND p.bin = a.bin
GROUP BY a.model_version, a.score_date, a.previous_date, a.n_rows
