-- Logo churn rate per month (January 2023 to June 2024) and tier.
WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2023-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) t(m)
),
acct AS (
    SELECT plan_tier, signup_date,
           CASE WHEN is_churned = 1 THEN churn_date END AS end_date
    FROM customers
),
tiers AS (SELECT DISTINCT plan_tier FROM customers)
SELECT mo.month, t.plan_tier,
       CAST(count(a.signup_date) FILTER (WHERE a.signup_date < mo.month AND (a.end_date IS NULL OR a.end_date >= mo.month)) AS BIGINT) AS active_at_start,
       CAST(count(a.signup_date) FILTER (WHERE a.end_date >= mo.month AND a.end_date < mo.month + INTERVAL 1 MONTH) AS BIGINT) AS churned_in_month,
       CASE WHEN count(a.signup_date) FILTER (WHERE a.signup_date < mo.month AND (a.end_date IS NULL OR a.end_date >= mo.month)) = 0 THEN NULL
            ELSE CAST(count(a.signup_date) FILTER (WHERE a.end_date >= mo.month AND a.end_date < mo.month + INTERVAL 1 MONTH) AS DOUBLE)
                 / count(a.signup_date) FILTER (WHERE a.signup_date < mo.month AND (a.end_date IS NULL OR a.end_date >= mo.month)) END AS churn_rate
FROM months mo CROSS JOIN tiers t
LEFT JOIN acct a ON a.plan_tier IS NOT DISTINCT FROM t.plan_tier
GROUP BY mo.month, t.plan_tier
