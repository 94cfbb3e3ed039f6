-- Encoded CRM attributes per CRM row: income band, age group, one-hot segment and source.
WITH segs AS (SELECT DISTINCT broker_segment AS v FROM crm_profiles WHERE broker_segment IS NOT NULL),
srcs AS (SELECT DISTINCT lead_source AS v FROM crm_profiles WHERE lead_source IS NOT NULL),
seg_map AS (
  SELECT c.lead_id, map_from_entries(list((s.v, CASE WHEN c.broker_segment = s.v THEN 1.0 ELSE 0.0 END))) AS seg
  FROM crm_profiles c CROSS JOIN segs s GROUP BY c.lead_id
),
src_map AS (
  SELECT c.lead_id, map_from_entries(list((s.v, CASE WHEN c.lead_source = s.v THEN 1.0 ELSE 0.0 END))) AS src
  FROM crm_profiles c CROSS JOIN srcs s GROUP BY c.lead_id
)
SELECT c.lead_id,
  CASE c.customer_income_band WHEN 'E' THEN 0.0 WHEN 'D' THEN 1.0 WHEN 'C' THEN 2.0 WHEN 'B' THEN 3.0
       WHEN 'A' THEN 4.0 ELSE -1.0 END AS income_band,
  CASE WHEN c.customer_age > 0 AND c.customer_age <= 25 THEN 0.0 WHEN c.customer_age > 25 AND c.customer_age <= 35 THEN 1.0
       WHEN c.customer_age > 35 AND c.customer_age <= 45 THEN 2.0 WHEN c.customer_age > 45 AND c.customer_age <= 60 THEN 3.0
       WHEN c.customer_age > 60 AND c.customer_age <= 120 THEN 4.0 END AS age_group,
  g.seg, r.src
FROM crm_profiles c LEFT JOIN seg_map g USING (lead_id) LEFT JOIN src_map r USING (lead_id)
