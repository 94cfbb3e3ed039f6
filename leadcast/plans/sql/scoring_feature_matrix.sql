-- Scoring matrix of 2024-06-30: the training matrix's rows of the active leads, without the label.
WITH rfm AS (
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

), beh AS (
SELECT lead_id,
    count_if(event_date >= DATE '2024-06-23') AS w7d_n_events,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'CALL_ANSWERED') AS w7d_n_calls_answered,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'CALL_MISSED') AS w7d_n_calls_missed,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'QUOTE_VIEWED') AS w7d_n_quotes_viewed,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'PROPOSAL_SENT') AS w7d_n_proposals,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'EMAIL_OPENED') AS w7d_n_email_open,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'EMAIL_CLICKED') AS w7d_n_email_click,
    count_if(event_date >= DATE '2024-06-23' AND event_type = 'PORTAL_LOGIN') AS w7d_n_portal_login,
    count(DISTINCT CASE WHEN event_date >= DATE '2024-06-23' THEN channel END) AS w7d_channel_diversity,
    count_if(event_date >= DATE '2024-05-31') AS w30d_n_events,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'CALL_ANSWERED') AS w30d_n_calls_answered,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'CALL_MISSED') AS w30d_n_calls_missed,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'QUOTE_VIEWED') AS w30d_n_quotes_viewed,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'PROPOSAL_SENT') AS w30d_n_proposals,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'EMAIL_OPENED') AS w30d_n_email_open,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'EMAIL_CLICKED') AS w30d_n_email_click,
    count_if(event_date >= DATE '2024-05-31' AND event_type = 'PORTAL_LOGIN') AS w30d_n_portal_login,
    count(DISTINCT CASE WHEN event_date >= DATE '2024-05-31' THEN channel END) AS w30d_channel_diversity,
    count_if(event_date >= DATE '2024-04-01') AS w90d_n_events,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'CALL_ANSWERED') AS w90d_n_calls_answered,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'CALL_MISSED') AS w90d_n_calls_missed,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'QUOTE_VIEWED') AS w90d_n_quotes_viewed,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'PROPOSAL_SENT') AS w90d_n_proposals,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'EMAIL_OPENED') AS w90d_n_email_open,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'EMAIL_CLICKED') AS w90d_n_email_click,
    count_if(event_date >= DATE '2024-04-01' AND event_type = 'PORTAL_LOGIN') AS w90d_n_portal_login,
    count(DISTINCT CASE WHEN event_date >= DATE '2024-04-01' THEN channel END) AS w90d_channel_diversity,
    CASE WHEN count_if(event_type IN ('CALL_ANSWERED', 'CALL_MISSED')) > 0
         THEN count_if(event_type = 'CALL_ANSWERED') / count_if(event_type IN ('CALL_ANSWERED', 'CALL_MISSED'))::DOUBLE
         ELSE 0.0 END AS answer_rate_all_time,
    CAST(coalesce(DATE '2024-06-30' - max(CASE WHEN event_type IN ('CALL_ANSWERED', 'QUOTE_VIEWED', 'EMAIL_CLICKED', 'PORTAL_LOGIN')
                                             THEN event_date END), 999) AS INTEGER) AS days_since_last_engagement
FROM raw_events
GROUP BY lead_id

), prod AS (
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

), crm AS (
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

), product_vocab AS (
  SELECT DISTINCT product_code AS v FROM lead_products WHERE is_active = 1
), seg_vocab AS (
  SELECT DISTINCT broker_segment AS v FROM crm_profiles WHERE broker_segment IS NOT NULL
), src_vocab AS (
  SELECT DISTINCT lead_source AS v FROM crm_profiles WHERE lead_source IS NOT NULL
)
SELECT l.lead_id,
  coalesce(r.recency_days, -1) AS recency_days, coalesce(r.frequency_contacts, -1) AS frequency_contacts,
  coalesce(r.monetary_premium, -1) AS monetary_premium, coalesce(r.monetary_tier, -1) AS monetary_tier,
  coalesce(r.rfm_composite, -1) AS rfm_composite,
  coalesce(b.w7d_n_events, -1) AS w7d_n_events,
  coalesce(b.w7d_n_calls_answered, -1) AS w7d_n_calls_answered,
  coalesce(b.w7d_n_calls_missed, -1) AS w7d_n_calls_missed,
  coalesce(b.w7d_n_quotes_viewed, -1) AS w7d_n_quotes_viewed,
  coalesce(b.w7d_n_proposals, -1) AS w7d_n_proposals,
  coalesce(b.w7d_n_email_open, -1) AS w7d_n_email_open,
  coalesce(b.w7d_n_email_click, -1) AS w7d_n_email_click,
  coalesce(b.w7d_n_portal_login, -1) AS w7d_n_portal_login,
  coalesce(b.w7d_channel_diversity, -1) AS w7d_channel_diversity,
  coalesce(b.w30d_n_events, -1) AS w30d_n_events,
  coalesce(b.w30d_n_calls_answered, -1) AS w30d_n_calls_answered,
  coalesce(b.w30d_n_calls_missed, -1) AS w30d_n_calls_missed,
  coalesce(b.w30d_n_quotes_viewed, -1) AS w30d_n_quotes_viewed,
  coalesce(b.w30d_n_proposals, -1) AS w30d_n_proposals,
  coalesce(b.w30d_n_email_open, -1) AS w30d_n_email_open,
  coalesce(b.w30d_n_email_click, -1) AS w30d_n_email_click,
  coalesce(b.w30d_n_portal_login, -1) AS w30d_n_portal_login,
  coalesce(b.w30d_channel_diversity, -1) AS w30d_channel_diversity,
  coalesce(b.w90d_n_events, -1) AS w90d_n_events,
  coalesce(b.w90d_n_calls_answered, -1) AS w90d_n_calls_answered,
  coalesce(b.w90d_n_calls_missed, -1) AS w90d_n_calls_missed,
  coalesce(b.w90d_n_quotes_viewed, -1) AS w90d_n_quotes_viewed,
  coalesce(b.w90d_n_proposals, -1) AS w90d_n_proposals,
  coalesce(b.w90d_n_email_open, -1) AS w90d_n_email_open,
  coalesce(b.w90d_n_email_click, -1) AS w90d_n_email_click,
  coalesce(b.w90d_n_portal_login, -1) AS w90d_n_portal_login,
  coalesce(b.w90d_channel_diversity, -1) AS w90d_channel_diversity,
  coalesce(b.answer_rate_all_time, -1) AS answer_rate_all_time,
  coalesce(b.days_since_last_engagement, -1) AS days_since_last_engagement,
  coalesce(p.has_product, (SELECT map_from_entries(list((v, 0.0))) FROM product_vocab)) AS has_product,
  coalesce(p.n_active_products, -1) AS n_active_products,
  coalesce(c.income_band, -1) AS income_band, coalesce(c.age_group, -1) AS age_group,
  coalesce(c.seg, (SELECT map_from_entries(list((v, -1.0))) FROM seg_vocab)) AS seg,
  coalesce(c.src, (SELECT map_from_entries(list((v, -1.0))) FROM src_vocab)) AS src
FROM leads l
JOIN rfm r USING (lead_id)
LEFT JOIN beh b USING (lead_id)
LEFT JOIN prod p USING (lead_id)
LEFT JOIN crm c USING (lead_id)
WHERE l.lead_id IN (SELECT lead_id FROM dim_leads WHERE partition_date = DATE '2024-06-29'
                    AND status IS NOT NULL AND status NOT IN ('DISQUALIFIED', 'CONVERTED', 'OPTED_OUT'))
