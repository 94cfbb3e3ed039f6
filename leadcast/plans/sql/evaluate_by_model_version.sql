-- AUROC, average precision, base rate and top-decile lift per model version on 2024-06-30.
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
), per AS (
  SELECT model_version, score, count(*) AS n, sum(label) AS p FROM scored GROUP BY model_version, score
), cum AS (
  SELECT *, sum(n) OVER w AS cum_n, sum(p) OVER w AS cum_p,
         sum(n) OVER (PARTITION BY model_version) AS nn, sum(p) OVER (PARTITION BY model_version) AS pp
  FROM per WINDOW w AS (PARTITION BY model_version ORDER BY score DESC)
), pct AS (
  SELECT model_version, quantile_cont(score, 0.9) AS p90 FROM scored GROUP BY model_version
), agg AS (
  SELECT c.model_version, max(c.nn) AS nn, max(c.pp) AS pp,
         sum(c.p * ((c.nn - c.pp) - (c.cum_n - c.cum_p) + (c.n - c.p) / 2.0)) AS auc,
         sum(c.p / c.pp * (c.cum_p / c.cum_n)) AS ap,
         sum(CASE WHEN c.score >= q.p90 THEN c.p END) / sum(CASE WHEN c.score >= q.p90 THEN c.n END) AS top_rate
  FROM cum c JOIN pct q ON q.model_version IS NOT DISTINCT FROM c.model_version
  GROUP BY c.model_version
)
SELECT model_version, CAST(nn AS BIGINT) AS n_rows,
       CASE WHEN pp > 0 AND nn - pp > 0 THEN auc / (pp * (nn - pp)) END AS auroc,
       CASE WHEN pp > 0 THEN ap END AS aucpr,
       pp / nn AS base_rate,
       CASE WHEN pp > 0 THEN top_rate / (pp / nn) ELSE 0.0 END AS lift_top10
FROM agg
