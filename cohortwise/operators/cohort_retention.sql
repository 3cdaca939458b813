-- Cohort retention curve, ages 0..18, written plainly: every account repeated per age.
WITH life AS (
    SELECT plan_tier,
           CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
           CAST(12 * (year(coalesce(churn_date, DATE '2024-06-30')) - year(signup_date))
                + month(coalesce(churn_date, DATE '2024-06-30')) - month(signup_date) AS INTEGER) AS months_active
    FROM customers
),
ages AS (SELECT CAST(range AS INTEGER) AS months_since_signup FROM range(0, 19))
SELECT l.cohort_month,
       a.months_since_signup,
       l.plan_tier,
       CAST(count(*) AS BIGINT) AS cohort_size,
       CAST(count(*) FILTER (WHERE l.months_active >= a.months_since_signup) AS BIGINT) AS retained_count,
       CAST(count(*) FILTER (WHERE l.months_active >= a.months_since_signup) AS DOUBLE) * 100.0 / count(*) AS retention_pct
FROM life l CROSS JOIN ages a
GROUP BY l.cohort_month, a.months_since_signup, l.plan_tier
