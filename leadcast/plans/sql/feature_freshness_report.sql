-- Late rows of the event log, and the leads whose behaviour features differ without them.
-- Features are computed twice per day: from all rows, and from those that had arrived when the day ended.
WITH days AS (
  SELECT DISTINCT partition_date + 1 AS score_date FROM dim_leads
), active AS (
  SELECT DISTINCT y.score_date, l.lead_id FROM dim_leads l JOIN days y ON l.partition_date = y.score_date - 1
  WHERE l.status IS NOT NULL AND l.status NOT IN ('DISQUALIFIED', 'CONVERTED', 'OPTED_OUT')
), scoped AS (
  SELECT y.score_date, v.on_time, e.lead_id, e.event_date, e.event_type, e.channel,
         e.event_date >= y.score_date - 7 AS in7, e.event_date >= y.score_date - 30 AS in30
  FROM raw_events e JOIN days y ON e.event_date BETWEEN y.score_date - 90 AND y.score_date
  JOIN (VALUES (true), (false)) v(on_time)
    ON NOT v.on_time OR CAST(e.ingested_at AS TIMESTAMP) <= CAST(y.score_date + 1 AS TIMESTAMP)
), agg AS (
  SELECT score_date, on_time, lead_id,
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
  FROM scoped GROUP BY score_date, on_time, lead_id
), compared AS (
  SELECT score_date, lead_id, count(*) = 2 AND count(DISTINCT row(
      w7d_n_events, w7d_calls_answered, w7d_calls_missed, w7d_quotes_viewed, w7d_proposals_sent,
      w7d_email_opens, w7d_email_clicks, w7d_channel_diversity, w30d_n_events, w30d_calls_answered,
      w30d_calls_missed, w30d_quotes_viewed, w30d_proposals_sent, w30d_email_opens, w30d_email_clicks,
      w30d_channel_diversity, w90d_n_events, w90d_calls_answered, w90d_calls_missed, w90d_channel_diversity,
      last_engaged)) = 1 AS same
  FROM agg GROUP BY score_date, lead_id
), leads AS (
  SELECT a.score_date, count(*) AS n_active_leads, count_if(NOT c.same) AS n_leads_changed
  FROM active a LEFT JOIN compared c USING (score_date, lead_id) GROUP BY a.score_date
), log AS (
  SELECT event_date, count(*) AS n_rows,
         count_if(CAST(ingested_at AS TIMESTAMP) > CAST(event_date + 1 AS TIMESTAMP)) AS n_late
  FROM raw_events GROUP BY event_date
)
SELECT 'raw_events' AS table_name, r.event_date, r.n_rows, r.n_late, r.n_late / r.n_rows AS late_share,
  coalesce(l.n_active_leads, 0) AS n_active_leads, coalesce(l.n_leads_changed, 0) AS n_leads_changed
FROM log r LEFT JOIN leads l ON l.score_date = r.event_date
