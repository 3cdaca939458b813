-- Expected list-price charges: signup and every 30 days strictly before churn or the evaluation date.
WITH acct AS (
    SELECT c.customer_id, c.signup_date, p.monthly_price,
           least(coalesce(CASE WHEN c.is_churned = 1 THEN c.churn_date END, DATE '2024-06-30'), DATE '2024-06-30') AS end_date
    FROM customers c JOIN plan_prices p ON p.plan_tier = c.plan_tier
)
SELECT customer_id, CAST(k AS INTEGER) AS charge_number,
       CAST(signup_date + CAST(30 * (k - 1) AS INTEGER) AS DATE) AS event_date,
       monthly_price AS amount
FROM acct CROSS JOIN range(1, 1000) r(k)
WHERE signup_date + CAST(30 * (k - 1) AS INTEGER) < end_date
