-- Category vocabulary of the feature matrix: active product codes and non-NULL CRM categories.
WITH vals AS (
  SELECT DISTINCT 'product_code' AS kind, product_code AS value FROM lead_products WHERE is_active = 1
  UNION SELECT DISTINCT 'broker_segment', broker_segment FROM crm_profiles WHERE broker_segment IS NOT NULL
  UNION SELECT DISTINCT 'lead_source', lead_source FROM crm_profiles WHERE lead_source IS NOT NULL
)
SELECT kind, value,
       CASE kind WHEN 'product_code' THEN 'has_product_' WHEN 'broker_segment' THEN 'seg_' ELSE 'src_' END || value
         AS column_name,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY value COLLATE "C") - 1 AS INTEGER) AS position
FROM vals
