-- Top three argument codes of 2024-06-30 per lead and the highest relevance.
WITH day AS (
  SELECT lead_id, argument_code, relevance_score FROM stg_lead_arguments WHERE argument_date = DATE '2024-06-30'
), ranked AS (
  SELECT lead_id, argument_code,
         row_number() OVER (PARTITION BY lead_id ORDER BY relevance_score DESC NULLS LAST, argument_code) AS rn
  FROM day WHERE argument_code IS NOT NULL
), top3 AS (
  SELECT lead_id, list(argument_code ORDER BY rn) AS codes FROM ranked WHERE rn <= 3 GROUP BY lead_id
), best AS (
  SELECT lead_id, coalesce(max(relevance_score), 0.0) AS max_argument_relevance FROM day GROUP BY lead_id
)
SELECT b.lead_id, coalesce(t.codes, CAST([] AS VARCHAR[])) AS top_arguments, b.max_argument_relevance
FROM best b LEFT JOIN top3 t USING (lead_id)
