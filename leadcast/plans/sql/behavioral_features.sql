-- Training behaviour features per lead on 2024-06-30, over all events (future ones too).
SELECT lead_id,
    count_if(event_date >= DATE '2024-06-23') AS w7d_n_events,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'CALL_ANSWERED') AS w7d_n_calls_answered,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'CALL_MISSED') AS w7d_n_calls_missed,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'QUOTE_VIEWED') AS w7d_n_quotes_viewed,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'PROPOSAL_SENT') AS w7d_n_proposals,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'EMAIL_OPENED') AS w7d_n_email_open,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'EMAIL_CLICKED') AS w7d_n_email_click,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'PORTAL_LOGIN') AS w7d_n_portal_login,
    count(DISTINCT CASE WHEN event_date >= DATE '2024-06-23' THEN channel END) AS w7d_channel_diversity,
    count_if(event_date >= DATE '2024-05-31') AS w30d_n_events,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'CALL_ANSWERED') AS w30d_n_calls_answered,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'CALL_MISSED') AS w30d_n_calls_missed,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'QUOTE_VIEWED') AS w30d_n_quotes_viewed,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'PROPOSAL_SENT') AS w30d_n_proposals,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'EMAIL_OPENED') AS w30d_n_email_open,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'EMAIL_CLICKED') AS w30d_n_email_click,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'PORTAL_LOGIN') AS w30d_n_portal_login,
    count(DISTINCT CASE WHEN event_date >= DATE '2024-05-31' THEN channel END) AS w30d_channel_diversity,
    count_if(event_date >= DATE '2024-04-01') AS w90d_n_events,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'CALL_ANSWERED') AS w90d_n_calls_answered,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'CALL_MISSED') AS w90d_n_calls_missed,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'QUOTE_VIEWED') AS w90d_n_quotes_viewed,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'PROPOSAL_SENT') AS w90d_n_proposals,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'EMAIL_OPENED') AS w90d_n_email_open,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'EMAIL_CLICKED') AS w90d_n_email_click,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'PORTAL_LOGIN') AS w90d_n_portal_login,
    count(DISTINCT CASE WHEN event_date >= DATE '2024-04-01' THEN channel END) AS w90d_channel_diversity,
    CASE WHEN count_if(event_type IN ('CALL_ANSWERED', 'CALL_MISSED')) > 0
         THEN count_if(event_type = 'CALL_ANSWERED') / count_if(event_type IN ('CALL_ANSWERED', 'CALL_MISSED'))::DOUBLE
         ELSE 0.0 END AS answer_rate_all_time,
    CAST(coalesce(DATE '2024-06-30' - max(CASE WHEN event_type IN ('CALL_ANSWERED', 'QUOTE_VIEWED', 'EMAIL_CLICKED', 'PORTAL_LOGIN')
                                             THEN event_date END), 999) AS INTEGER) AS days_since_last_engagement
FROM raw_events
GROUP BY lead_id
