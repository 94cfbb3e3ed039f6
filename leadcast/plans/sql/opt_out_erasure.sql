-- Rows of people who opted out by 2024-06-30 in the call lists and behaviour features of 2024-06-23..2024-06-30.
WITH opted_out AS (
  SELECT lead_id FROM dim_leads WHERE partition_date <= DATE '2024-06-30' AND status IS NOT NULL
  GROUP BY lead_id HAVING arg_max(status, partition_date) = 'OPTED_OUT'
), typed AS (
  SELECT customer_id, regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS digits FROM dim_customers
), people AS (
  SELECT customer_id, CASE WHEN length(digits) IN (11, 14) AND replace(digits, digits[1], '') <> ''
                           THEN digits ELSE 'record ' || customer_id END AS person FROM typed
), links AS (
  SELECT DISTINCT l.lead_id, p.person FROM dim_leads l JOIN people p USING (customer_id) WHERE l.partition_date <= DATE '2024-06-30'
), gone AS (
  SELECT lead_id FROM opted_out
  UNION SELECT lead_id FROM links WHERE person IN (SELECT person FROM links JOIN opted_out USING (lead_id))
), stored AS (
  SELECT 'mart_lead_scoring' AS table_name, score_date, lead_id FROM call_lists
  UNION ALL SELECT DISTINCT 'feat_behavioral', partition_date + 1, lead_id FROM dim_leads
  WHERE partition_date BETWEEN DATE '2024-06-22' AND DATE '2024-06-29'
    AND status IS NOT NULL AND status NOT IN ('DISQUALIFIED', 'CONVERTED', 'OPTED_OUT')
)
SELECT table_name, score_date, count_if(lead_id IN (SELECT lead_id FROM gone)) AS n_erased,
       count_if(lead_id NOT IN (SELECT lead_id FROM gone)) AS n_kept
FROM stored GROUP BY table_name, score_date
