-- Expected list-price charges against recorded revenue events before each account's end date.
WITH acct AS (
    SELECT c.customer_id, c.signup_date, p.monthly_price,
           least(coalesce(CASE WHEN c.is_churned = 1 THEN c.churn_date END, DATE '2024-06-30'), DATE '2024-06-30') AS end_date
    FROM customers c JOIN plan_prices p ON p.plan_tier = c.plan_tier
),
ex AS (
    SELECT customer_id, monthly_price,
           CASE WHEN end_date > signup_date THEN CAST(ceil((end_date - signup_date) / 30.0) AS BIGINT) ELSE 0 END AS n
    FROM acct
),
r AS (SELECT DISTINCT * FROM revenue_events),
rec AS (
    SELECT r.customer_id, count(*) FILTER (WHERE r.event_type = 'payment') AS np, sum(r.amount) AS amt
    FROM r JOIN acct a ON a.customer_id = r.customer_id
    WHERE r.event_date < a.end_date
    GROUP BY 1
)
SELECT e.customer_id, CAST(e.n AS BIGINT) AS expected_charges,
       CAST(e.n * e.monthly_price AS DECIMAL(28,2)) AS expected_amount,
       CAST(coalesce(rec.np, 0) AS BIGINT) AS recorded_payments,
       CAST(coalesce(rec.amt, 0) AS DECIMAL(28,2)) AS recorded_amount,
       CAST(coalesce(rec.amt, 0) - e.n * e.monthly_price AS DECIMAL(28,2)) AS amount_gap,
       CAST(coalesce(rec.np, 0) - e.n AS BIGINT) AS charge_gap
FROM ex e LEFT JOIN rec ON rec.customer_id = e.customer_id
