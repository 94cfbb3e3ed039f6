-- Behaviour features for every score date 2024-06-21..2024-06-30, each as its own daily run.
WITH days AS (
  SELECT CAST(d AS DATE) AS score_date FROM generate_series(DATE '2024-06-21', DATE '2024-06-30', INTERVAL 1 DAY) t(d)
), active AS (
  SELECT DISTINCT y.score_date, l.lead_id FROM dim_leads l JOIN days y ON l.partition_date = y.score_date - 1
  WHERE l.status IS NOT NULL AND l.status NOT IN ('DISQUALIFIED', 'CONVERTED', 'OPTED_OUT')
), scoped AS (
  SELECT y.score_date, e.lead_id, e.event_date, e.event_type, e.channel,
         e.event_date >= y.score_date - 7 AS in7, e.event_date >= y.score_date - 30 AS in30
  FROM raw_events e JOIN days y ON e.event_date BETWEEN y.score_date - 90 AND y.score_date
), agg AS (
  SELECT score_date, lead_id,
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
  FROM scoped GROUP BY score_date, lead_id
)
SELECT a.lead_id, a.score_date,
  g.w7d_n_events, g.w7d_calls_answered, g.w7d_calls_missed, g.w7d_quotes_viewed, g.w7d_proposals_sent,
  g.w7d_email_opens, g.w7d_email_clicks, g.w7d_channel_diversity,
  g.w30d_n_events, g.w30d_calls_answered, g.w30d_calls_missed, g.w30d_quotes_viewed, g.w30d_proposals_sent,
  g.w30d_email_opens, g.w30d_email_clicks, g.w30d_channel_diversity,
  g.w90d_n_events, g.w90d_calls_answered, g.w90d_calls_missed, g.w90d_channel_diversity,
  CASE WHEN g.w90d_calls_answered + g.w90d_calls_missed > 0
       THEN g.w90d_calls_answered / (g.w90d_calls_answered + g.w90d_calls_missed)::DOUBLE ELSE 0.0 END
    AS answer_rate_90d,
  CAST(a.score_date - g.last_engaged AS INTEGER) AS days_since_last_engagement,
  round(least(100, 2 * coalesce(g.w30d_n_events, 0) + 5 * coalesce(g.w30d_calls_answered, 0)
                   + 8 * coalesce(g.w30d_quotes_viewed, 0) + 4 * coalesce(g.w30d_email_clicks, 0)
                   + 3 * coalesce(g.w7d_n_events, 0))::DOUBLE, 2) AS engagement_score
FROM active a LEFT JOIN agg g USING (score_date, lead_id)
