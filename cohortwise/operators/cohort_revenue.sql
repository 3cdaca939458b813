-- Revenue and paying accounts per signup cohort, tier and months since signup.
WITH r AS (SELECT DISTINCT * FROM revenue_events)
SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month, c.plan_tier,
       CAST(12 * (year(r.event_date) - year(c.signup_date)) + month(r.event_date) - month(c.signup_date) AS INTEGER) AS months_since_signup,
       CAST(sum(r.amount) AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT r.customer_id) AS BIGINT) AS paying_accounts
FROM r JOIN customers c ON c.customer_id = r.customer_id
GROUP BY 1, 2, 3
