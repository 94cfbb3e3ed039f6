-- Differences between the call lists of 2024-06-29 and 2024-06-30. call_lists: the rows of mart_backfill.sql.
WITH today AS (SELECT * EXCLUDE (score_date) FROM call_lists WHERE score_date = DATE '2024-06-30'),
before AS (SELECT * EXCLUDE (score_date) FROM call_lists WHERE score_date = DATE '2024-06-29'),
changed AS (SELECT * FROM today EXCEPT SELECT * FROM before)
SELECT lead_id, CASE WHEN lead_id IN (SELECT lead_id FROM before) THEN 'CHANGE' ELSE 'ADD' END AS action,
  c.* EXCLUDE (lead_id), DATE '2024-06-30' AS score_date
FROM changed c
UNION ALL
SELECT b.lead_id, 'REMOVE', t.* EXCLUDE (lead_id), DATE '2024-06-30'
FROM before b LEFT JOIN today t USING (lead_id) WHERE t.lead_id IS NULL
