-- Answer rates of the active leads of 2024-06-30 before and after noon, three hours behind UTC.
WITH active AS (
  SELECT DISTINCT lead_id FROM dim_leads WHERE partition_date = DATE '2024-06-29'
    AND status IS NOT NULL AND status NOT IN ('DISQUALIFIED', 'CONVERTED', 'OPTED_OUT')
), calls AS (
  SELECT lead_id, event_type = 'CALL_ANSWERED' AS answered,
         hour(CAST(ingested_at AS TIMESTAMP) - INTERVAL 3 HOUR) < 12 AS morning
  FROM raw_events
  WHERE event_type IN ('CALL_ANSWERED', 'CALL_MISSED') AND event_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
    AND CAST(CAST(ingested_at AS TIMESTAMP) AS DATE) = event_date
), rates AS (
  SELECT a.lead_id, count(*) FILTER (morning) AS n_morning_calls, avg(CAST(answered AS INTEGER)) FILTER (morning) AS morning_answer_rate,
         count(*) FILTER (NOT morning) AS n_afternoon_calls, avg(CAST(answered AS INTEGER)) FILTER (NOT morning) AS afternoon_answer_rate
  FROM active a LEFT JOIN calls c USING (lead_id) GROUP BY a.lead_id
)
SELECT *, CASE WHEN morning_answer_rate > afternoon_answer_rate THEN 'MORNING'
               WHEN morning_answer_rate < afternoon_answer_rate THEN 'AFTERNOON' ELSE 'ANY' END AS suggested_call_window
FROM rates
