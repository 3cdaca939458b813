-- One churn feature row per account, missing values 0.
WITH s AS (SELECT DISTINCT * FROM subscriptions),
r AS (SELECT DISTINCT * FROM revenue_events),
sa AS (
    SELECT customer_id,
           count(*) FILTER (WHERE event_type IN ('upgrade', 'downgrade')) AS plan_change_count,
           CAST(sum(mrr_amount) AS DOUBLE) / count(mrr_amount) AS avg_mrr
    FROM s GROUP BY customer_id
),
ra AS (SELECT customer_id, CAST(sum(amount) AS DOUBLE) AS total_revenue, max(event_date) AS last_event_date FROM r GROUP BY customer_id)
SELECT c.customer_id, c.is_churned,
       CAST(floor((DATE '2024-06-30' - c.signup_date) / 30.0) AS INTEGER) AS tenure_months,
       CASE c.plan_tier WHEN 'Starter' THEN 1 WHEN 'Growth' THEN 2 WHEN 'Enterprise' THEN 3 ELSE 0 END AS plan_numeric,
       CAST(coalesce(sa.plan_change_count, 0) AS BIGINT) AS plan_change_count,
       coalesce(sa.avg_mrr, CAST(0 AS DOUBLE)) AS avg_mrr,
       coalesce(ra.total_revenue, CAST(0 AS DOUBLE)) AS total_revenue,
       CAST(coalesce(DATE '2024-06-30' - ra.last_event_date, 0) AS INTEGER) AS days_since_last_payment
FROM customers c
LEFT JOIN sa ON sa.customer_id = c.customer_id
LEFT JOIN ra ON ra.customer_id = c.customer_id
