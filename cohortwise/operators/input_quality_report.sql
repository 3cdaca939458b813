-- Data-quality report: churn-field conflicts, unknown tiers, repeated keys, missing and unknown accounts, null measures.
WITH s AS (SELECT DISTINCT * FROM subscriptions WHERE subscription_id IS NOT NULL),
t AS (SELECT DISTINCT * FROM marketing_touchpoints WHERE touchpoint_id IS NOT NULL),
r AS (SELECT DISTINCT * FROM revenue_events WHERE event_id IS NOT NULL)
SELECT 'customers' AS table_name, 'flag_without_date' AS check_name,
       CAST(count(DISTINCT customer_id) FILTER (WHERE is_churned = 1 AND churn_date IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL SELECT 'customers', 'date_without_flag', count(DISTINCT customer_id) FILTER (WHERE is_churned = 0 AND churn_date IS NOT NULL) FROM customers
UNION ALL SELECT 'customers', 'churn_before_signup', count(DISTINCT customer_id) FILTER (WHERE churn_date < signup_date) FROM customers
UNION ALL SELECT 'customers', 'unknown_plan_tier', count(DISTINCT customer_id) FILTER (WHERE plan_tier IS NULL OR plan_tier NOT IN ('Starter', 'Growth', 'Enterprise')) FROM customers
UNION ALL SELECT 'subscriptions', 'repeated_key', (SELECT count(*) FROM subscriptions WHERE subscription_id IS NOT NULL) - (SELECT count(DISTINCT subscription_id) FROM subscriptions)
UNION ALL SELECT 'subscriptions', 'null_customer', count(*) FILTER (WHERE customer_id IS NULL) FROM s
UNION ALL SELECT 'subscriptions', 'unknown_customer', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)) FROM s
UNION ALL SELECT 'subscriptions', 'null_measure', count(*) FILTER (WHERE mrr_amount IS NULL) FROM s
UNION ALL SELECT 'marketing_touchpoints', 'repeated_key', (SELECT count(*) FROM marketing_touchpoints WHERE touchpoint_id IS NOT NULL) - (SELECT count(DISTINCT touchpoint_id) FROM marketing_touchpoints)
UNION ALL SELECT 'marketing_touchpoints', 'null_customer', count(*) FILTER (WHERE customer_id IS NULL) FROM t
UNION ALL SELECT 'marketing_touchpoints', 'unknown_customer', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)) FROM t
UNION ALL SELECT 'marketing_touchpoints', 'null_measure', count(*) FILTER (WHERE cost IS NULL) FROM t
UNION ALL SELECT 'revenue_events', 'repeated_key', (SELECT count(*) FROM revenue_events WHERE event_id IS NOT NULL) - (SELECT count(DISTINCT event_id) FROM revenue_events)
UNION ALL SELECT 'revenue_events', 'null_customer', count(*) FILTER (WHERE customer_id IS NULL) FROM r
UNION ALL SELECT 'revenue_events', 'unknown_customer', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)) FROM r
UNION ALL SELECT 'revenue_events', 'null_measure', count(*) FILTER (WHERE amount IS NULL) FROM r
