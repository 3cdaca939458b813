-- Tier averages of lifetime value, lifetime months and monthly value.
WITH r AS (SELECT DISTINCT * FROM revenue_events),
a AS (SELECT customer_id, sum(amount) AS total_revenue FROM r GROUP BY customer_id),
l AS (
    SELECT c.plan_tier, a.total_revenue,
           12 * (year(coalesce(c.churn_date, DATE '2024-06-30')) - year(c.signup_date))
             + month(coalesce(c.churn_date, DATE '2024-06-30')) - month(c.signup_date) AS m
    FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id
)
SELECT plan_tier,
       CAST(count(*) AS BIGINT) AS customer_count,
       CAST(sum(total_revenue) AS DOUBLE) / count(total_revenue) AS avg_ltv,
       CAST(trunc(CAST(sum(m) AS DOUBLE) / count(*)) AS BIGINT) AS avg_lifetime_months,
       avg(CASE WHEN m <= 0 THEN CAST(0 AS DOUBLE) ELSE CAST(total_revenue AS DOUBLE) / m END) AS avg_monthly_value
FROM l
GROUP BY plan_tier
ORDER BY avg_ltv DESC
