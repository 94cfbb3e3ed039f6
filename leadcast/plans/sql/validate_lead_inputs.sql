-- Lead-key checks of the four feature inputs.
WITH known AS (SELECT DISTINCT lead_id FROM leads WHERE lead_id IS NOT NULL),
ids AS (
  SELECT 'leads' AS table_name, lead_id FROM leads
  UNION ALL SELECT 'raw_events', lead_id FROM raw_events
  UNION ALL SELECT 'lead_products', lead_id FROM lead_products
  UNION ALL SELECT 'crm_profiles', lead_id FROM crm_profiles
), stats AS (
  SELECT table_name, count(*) AS n_rows, count_if(lead_id IS NULL) AS n_null_lead_id,
         count(lead_id) - count(DISTINCT lead_id) AS n_repeated_lead_id,
         count_if(lead_id IS NOT NULL AND table_name <> 'leads'
                  AND lead_id NOT IN (SELECT lead_id FROM known)) AS n_unknown_lead_id
  FROM ids GROUP BY table_name
)
SELECT table_name, n_rows, n_null_lead_id, n_repeated_lead_id, n_unknown_lead_id,
       CASE WHEN table_name IN ('leads', 'crm_profiles') THEN n_null_lead_id = 0 AND n_repeated_lead_id = 0
            ELSE true END AS valid
FROM stats
