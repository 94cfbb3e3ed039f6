-- Customer records by normalised tax id; records without a usable one stand alone.
WITH typed AS (SELECT customer_id, regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS digits FROM dim_customers),
records AS (
  SELECT customer_id, CASE WHEN length(digits) IN (11, 14) AND replace(digits, digits[1], '') <> '' THEN digits END AS tax_id
  FROM typed
)
SELECT customer_id, tax_id,
  CASE WHEN tax_id IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY tax_id) END AS master_customer_id,
  CASE WHEN tax_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY tax_id) END AS n_records
FROM records
