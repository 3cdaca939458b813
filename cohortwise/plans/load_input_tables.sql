-- Load report: stored rows, repeated keys dropped, rows quarantined (null key or account), rows loaded.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(customer_id) - count(DISTINCT customer_id) AS BIGINT) AS repeats_dropped,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows_quarantined,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS rows_loaded
FROM customers
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(subscription_id) - count(DISTINCT subscription_id) AS BIGINT) AS repeats_dropped,
       CAST(count(*) FILTER (WHERE subscription_id IS NULL) + count(DISTINCT subscription_id) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows_quarantined,
       CAST(count(DISTINCT subscription_id) - count(DISTINCT subscription_id) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows_loaded
FROM subscriptions
UNION ALL
SELECT 'marketing_touchpoints' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(touchpoint_id) - count(DISTINCT touchpoint_id) AS BIGINT) AS repeats_dropped,
       CAST(count(*) FILTER (WHERE touchpoint_id IS NULL) + count(DISTINCT touchpoint_id) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows_quarantined,
       CAST(count(DISTINCT touchpoint_id) - count(DISTINCT touchpoint_id) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows_loaded
FROM marketing_touchpoints
UNION ALL
SELECT 'revenue_events' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(event_id) - count(DISTINCT event_id) AS BIGINT) AS repeats_dropped,
       CAST(count(*) FILTER (WHERE event_id IS NULL) + count(DISTINCT event_id) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows_quarantined,
       CAST(count(DISTINCT event_id) - count(DISTINCT event_id) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows_loaded
FROM revenue_events
UNION ALL
SELECT 'plan_prices' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(plan_tier) - count(DISTINCT plan_tier) AS BIGINT) AS repeats_dropped,
       CAST(count(*) FILTER (WHERE plan_tier IS NULL) AS BIGINT) AS rows_quarantined,
       CAST(count(DISTINCT plan_tier) AS BIGINT) AS rows_loaded
FROM plan_prices
