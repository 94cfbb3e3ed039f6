-- Active leads of 2024-06-30: the 2024-06-29 snapshot without a closed or NULL status.
SELECT lead_id, min(status) AS status
FROM dim_leads
WHERE partition_date = DATE '2024-06-29'
  AND status IS NOT NULL
  AND status NOT IN ('DISQUALIFIED', 'CONVERTED', 'OPTED_OUT')
GROUP BY lead_id
