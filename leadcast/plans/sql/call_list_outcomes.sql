-- Calls, answers and conversions of listed leads. call_lists: the rows of mart_backfill.sql.
SELECT m.score_date, m.lead_id, m.broker_id, m.lead_tier, m.propensity_score, m.broker_priority_rank,
  EXISTS (SELECT 1 FROM raw_events e WHERE e.lead_id = m.lead_id AND e.event_date = m.score_date
          AND e.event_type IN ('CALL_ANSWERED', 'CALL_MISSED')) AS called,
  EXISTS (SELECT 1 FROM raw_events e WHERE e.lead_id = m.lead_id AND e.event_date = m.score_date
          AND e.event_type = 'CALL_ANSWERED') AS answered,
  CASE WHEN NOT EXISTS (SELECT 1 FROM dim_leads l WHERE l.lead_id = m.lead_id AND l.status = 'CONVERTED'
                        AND l.partition_date = m.score_date - 1)
       THEN (SELECT min(l.partition_date) FROM dim_leads l WHERE l.lead_id = m.lead_id AND l.status = 'CONVERTED'
             AND l.partition_date BETWEEN m.score_date AND DATE '2024-06-30') END AS converted_on
FROM call_lists m
