-- MRR ledger rebuilt by a recursive fold: list price, then each recorded change truncated, then churn.
WITH RECURSIVE acct AS (
    SELECT c.customer_id, c.signup_date, c.plan_tier, c.is_churned, c.churn_date, p.monthly_price,
           coalesce(CASE WHEN c.is_churned = 1 THEN c.churn_date END, DATE '2024-06-30') AS end_date
    FROM customers c JOIN plan_prices p ON p.plan_tier = c.plan_tier
),
ch AS (
    SELECT s.customer_id, s.event_type, s.event_date,
           row_number() OVER (PARTITION BY s.customer_id ORDER BY s.event_date, s.subscription_id) AS k
    FROM (SELECT DISTINCT * FROM subscriptions) s JOIN acct a ON a.customer_id = s.customer_id
    WHERE s.event_type IN ('upgrade', 'downgrade') AND s.event_date >= a.signup_date AND s.event_date < a.end_date
),
fold(customer_id, step, event_type, event_date, lvl) AS (
    SELECT customer_id, 0, 'new', signup_date, CAST(monthly_price AS DOUBLE) FROM acct
    UNION ALL
    SELECT f.customer_id, f.step + 1, ch.event_type, ch.event_date,
           floor(f.lvl * CASE WHEN ch.event_type = 'upgrade' THEN CAST(1.3 AS DOUBLE) ELSE CAST(0.7 AS DOUBLE) END)
    FROM fold f JOIN ch ON ch.customer_id = f.customer_id AND ch.k = f.step + 1
)
SELECT f.customer_id, CAST(f.step AS INTEGER) AS step, f.event_type, f.event_date,
       CAST(f.lvl AS DECIMAL(18,2)) AS mrr_amount, a.plan_tier
FROM fold f JOIN acct a ON a.customer_id = f.customer_id
UNION ALL
SELECT a.customer_id, CAST((SELECT count(*) FROM ch WHERE ch.customer_id = a.customer_id) + 1 AS INTEGER),
       'cancellation', a.churn_date, CAST(0 AS DECIMAL(18,2)), a.plan_tier
FROM acct a WHERE a.is_churned = 1 AND a.churn_date IS NOT NULL
