-- Per-broker summary of the 2024-06-30 call list.
WITH calls AS (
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
), behaviour AS (
WITH active AS (
  SELECT DISTINCT lead_id FROM dim_leads
  WHERE partition_date = DATE '2024-06-29' AND status IS NOT NULL
    AND status NOT IN ('DISQUALIFIED', 'CONVERTED', 'OPTED_OUT')
), scoped AS (
  SELECT lead_id, event_date, event_type, channel,
         event_date >= DATE '2024-06-23' AS in7, event_date >= DATE '2024-05-31' AS in30
  FROM raw_events WHERE event_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
), agg AS (
  SELECT lead_id,
    count_if(in7) AS w7d_n_events,
    count_if(in7 AND event_type = 'CALL_ANSWERED') AS w7d_calls_answered,
    count_if(in7 AND event_type = 'CALL_MISSED') AS w7d_calls_missed,
    count_if(in7 AND event_type = 'QUOTE_VIEWED') AS w7d_quotes_viewed,
    count_if(in7 AND event_type = 'PROPOSAL_SENT') AS w7d_proposals_sent,
    count_if(in7 AND event_type = 'EMAIL_OPENED') AS w7d_email_opens,
    count_if(in7 AND event_type = 'EMAIL_CLICKED') AS w7d_email_clicks,
    count(DISTINCT CASE WHEN in7 THEN channel END) AS w7d_channel_diversity,
    count_if(in30) AS w30d_n_events,
    count_if(in30 AND event_type = 'CALL_ANSWERED') AS w30d_calls_answered,
    count_if(in30 AND event_type = 'CALL_MISSED') AS w30d_calls_missed,
    count_if(in30 AND event_type = 'QUOTE_VIEWED') AS w30d_quotes_viewed,
    count_if(in30 AND event_type = 'PROPOSAL_SENT') AS w30d_proposals_sent,
    count_if(in30 AND event_type = 'EMAIL_OPENED') AS w30d_email_opens,
    count_if(in30 AND event_type = 'EMAIL_CLICKED') AS w30d_email_clicks,
    count(DISTINCT CASE WHEN in30 THEN channel END) AS w30d_channel_diversity,
    count(*) AS w90d_n_events,
    count_if(event_type = 'CALL_ANSWERED') AS w90d_calls_answered,
    count_if(event_type = 'CALL_MISSED') AS w90d_calls_missed,
    count(DISTINCT channel) AS w90d_channel_diversity,
    max(CASE WHEN event_type IN ('CALL_ANSWERED', 'QUOTE_VIEWED', 'EMAIL_CLICKED', 'PORTAL_LOGIN')
             THEN event_date END) AS last_engaged
  FROM scoped GROUP BY lead_id
)
SELECT a.lead_id, DATE '2024-06-30' AS score_date,
  g.w7d_n_events, g.w7d_calls_answered, g.w7d_calls_missed, g.w7d_quotes_viewed, g.w7d_proposals_sent,
  g.w7d_email_opens, g.w7d_email_clicks, g.w7d_channel_diversity,
  g.w30d_n_events, g.w30d_calls_answered, g.w30d_calls_missed, g.w30d_quotes_viewed, g.w30d_proposals_sent,
  g.w30d_email_opens, g.w30d_email_clicks, g.w30d_channel_diversity,
  g.w90d_n_events, g.w90d_calls_answered, g.w90d_calls_missed, g.w90d_channel_diversity,
  CASE WHEN g.w90d_calls_answered + g.w90d_calls_missed > 0
       THEN g.w90d_calls_answered / (g.w90d_calls_answered + g.w90d_calls_missed)::DOUBLE ELSE 0.0 END
    AS answer_rate_90d,
  CAST(DATE '2024-06-30' - g.last_engaged AS INTEGER) AS days_since_last_engagement,
  round(least(100, 2 * coalesce(g.w30d_n_events, 0) + 5 * coalesce(g.w30d_calls_answered, 0)
                   + 8 * coalesce(g.w30d_quotes_viewed, 0) + 4 * coalesce(g.w30d_email_clicks, 0)
                   + 3 * coalesce(g.w7d_n_events, 0))::DOUBLE, 2) AS engagement_score
FROM active a LEFT JOIN agg g USING (lead_id)
), args AS (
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
), cand AS (
  SELECT s.*, l.customer_id, l.broker_id, l.assigned_to, l.product_target,
         c.cpf_cnpj, c.customer_name, c.uf, c.customer_segment
  FROM staged s
  JOIN dim_leads l ON l.lead_id = s.lead_id AND l.partition_date = DATE '2024-06-29'
  JOIN dim_customers c ON c.customer_id = l.customer_id
), winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cpf_cnpj
                                 ORDER BY propensity_score DESC, lead_id, model_version NULLS LAST) AS rn
    FROM cand) WHERE rn = 1 AND lead_tier IN ('HOT', 'WARM')
)
SELECT w.lead_id, w.customer_name, w.uf, w.customer_segment, w.broker_id, w.assigned_to, w.propensity_score,
       w.lead_tier, w.model_version, w.product_target,
       coalesce(a.top_arguments, CAST([] AS VARCHAR[])) AS top_arguments,
       coalesce(a.max_argument_relevance, 0.0) AS max_argument_relevance,
       b.engagement_score, b.days_since_last_engagement, b.answer_rate_90d, b.w30d_n_events,
       CAST(rank() OVER (PARTITION BY w.broker_id ORDER BY w.propensity_score DESC) AS INTEGER) AS broker_priority_rank,
       CASE WHEN b.answer_rate_90d >= 0.5 THEN 'MORNING'
            WHEN b.days_since_last_engagement <= 3 THEN 'AFTERNOON' ELSE 'ANY' END AS suggested_call_window,
       DATE '2024-06-30' AS score_date
FROM winners w
LEFT JOIN args a ON a.lead_id = w.lead_id
LEFT JOIN behaviour b ON b.lead_id = w.lead_id
)
SELECT broker_id, count(*) AS n_leads, count_if(lead_tier = 'HOT') AS n_hot, count_if(lead_tier = 'WARM') AS n_warm,
       max(propensity_score) AS top_score, count_if(broker_priority_rank = 1) AS n_rank_one
FROM calls GROUP BY broker_id
