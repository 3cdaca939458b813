-- Realised revenue, payment count and months active of every account.
WITH r AS (SELECT DISTINCT * FROM revenue_events),
a AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue, count(*) AS payment_count
      FROM r GROUP BY customer_id)
SELECT c.customer_id, c.plan_tier, c.signup_date,
       CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month,
       a.total_revenue,
       CAST(coalesce(a.payment_count, 0) AS BIGINT) AS payment_count,
       CAST(12 * (year(coalesce(c.churn_date, DATE '2024-06-30')) - year(c.signup_date))
            + month(coalesce(c.churn_date, DATE '2024-06-30')) - month(c.signup_date) AS INTEGER) AS months_active
FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id
