-- Average cumulative revenue per account by age 0..18 for every signup cohort and tier.
WITH r AS (SELECT DISTINCT * FROM revenue_events),
pairs AS (
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, plan_tier, count(*) AS cohort_size
    FROM customers GROUP BY 1, 2
),
ev AS (
    SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month, c.plan_tier, r.amount,
           12 * (year(r.event_date) - year(c.signup_date)) + month(r.event_date) - month(c.signup_date) AS age
    FROM r JOIN customers c ON c.customer_id = r.customer_id
),
ages AS (SELECT CAST(range AS INTEGER) AS months_since_signup FROM range(0, 19)),
cum AS (
    SELECT p.cohort_month, a.months_since_signup, p.plan_tier, CAST(p.cohort_size AS BIGINT) AS cohort_size,
           CAST(coalesce((SELECT sum(ev.amount) FROM ev
                          WHERE ev.cohort_month = p.cohort_month
                            AND ev.plan_tier IS NOT DISTINCT FROM p.plan_tier
                            AND ev.age <= a.months_since_signup), 0) AS DECIMAL(28,2)) AS cumulative_revenue
    FROM pairs p CROSS JOIN ages a
)
SELECT *, CAST(cumulative_revenue AS DOUBLE) / cohort_size AS avg_cumulative_ltv FROM cum
