-- Month-end MRR and accounts with positive MRR per month and tier, from the latest row on or before each month end.
WITH s AS (SELECT DISTINCT * FROM subscriptions WHERE mrr_amount IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2023-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) t(m)),
cur AS (
    SELECT mo.month, s.customer_id, s.mrr_amount, s.plan_tier,
           row_number() OVER (PARTITION BY mo.month, s.customer_id ORDER BY s.event_date DESC, s.subscription_id DESC) AS rn
    FROM months mo JOIN s ON s.event_date <= last_day(mo.month)
)
SELECT month, plan_tier, CAST(sum(mrr_amount) AS DECIMAL(28,2)) AS mrr,
       CAST(count(*) FILTER (WHERE mrr_amount > 0) AS BIGINT) AS active_accounts
FROM cur WHERE rn = 1
GROUP BY month, plan_tier
