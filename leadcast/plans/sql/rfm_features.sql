-- RFM features per lead on 2024-06-30.
WITH base AS (
  SELECT lead_id,
    CASE WHEN last_contact_date IS NULL THEN NULL
         ELSE least(greatest(DATE '2024-06-30' - last_contact_date, 0), 730) END AS recency_days,
    CASE WHEN n_contacts_total IS NULL THEN NULL ELSE least(greatest(n_contacts_total, 0), 50) END AS frequency_contacts,
    total_premium_brl AS p
  FROM leads
), scored AS (
  SELECT *,
    CASE WHEN p IS NULL THEN NULL ELSE ln(1 + greatest(p, 0.0)) END AS monetary_premium,
    CASE WHEN p >= 0 AND p < 500 THEN 0.0 WHEN p >= 500 AND p < 2000 THEN 1.0 WHEN p >= 2000 AND p < 5000 THEN 2.0
         WHEN p >= 5000 AND p < 15000 THEN 3.0 WHEN p >= 15000 THEN 4.0 END AS monetary_tier,
    CASE WHEN recency_days > 0 AND recency_days <= 7 THEN 5 WHEN recency_days > 7 AND recency_days <= 30 THEN 4
         WHEN recency_days > 30 AND recency_days <= 90 THEN 3 WHEN recency_days > 90 AND recency_days <= 180 THEN 2
         WHEN recency_days > 180 AND recency_days <= 730 THEN 1 END AS r,
    CASE WHEN frequency_contacts >= 0 AND frequency_contacts <= 1 THEN 1 WHEN frequency_contacts > 1 AND frequency_contacts <= 3 THEN 2
         WHEN frequency_contacts > 3 AND frequency_contacts <= 7 THEN 3 WHEN frequency_contacts > 7 AND frequency_contacts <= 15 THEN 4
         WHEN frequency_contacts > 15 AND frequency_contacts <= 50 THEN 5 END AS f
  FROM base
)
SELECT lead_id, CAST(recency_days AS INTEGER) AS recency_days, CAST(frequency_contacts AS BIGINT) AS frequency_contacts,
       monetary_premium, monetary_tier, (r + f + monetary_tier) / 3.0 AS rfm_composite
FROM scored
