-- Active product flags per lead over the vocabulary of active product codes.
WITH active AS (SELECT DISTINCT lead_id, product_code FROM lead_products WHERE is_active = 1),
vocab AS (SELECT DISTINCT product_code FROM active),
holders AS (SELECT DISTINCT lead_id FROM active),
grid AS (
  SELECT h.lead_id, v.product_code, CASE WHEN a.lead_id IS NULL THEN 0.0 ELSE 1.0 END AS flag
  FROM holders h CROSS JOIN vocab v
  LEFT JOIN active a ON a.lead_id = h.lead_id AND a.product_code = v.product_code
)
SELECT lead_id, map_from_entries(list((product_code, flag))) AS has_product, sum(flag)::DOUBLE AS n_active_products
FROM grid GROUP BY lead_id
