-- Percent of each cohort and tier active after 1, 3, 6 and 12 calendar months.
WITH life AS (
    SELECT plan_tier,
           CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
           12 * (year(coalesce(churn_date, DATE '2024-06-30')) - year(signup_date))
             + month(coalesce(churn_date, DATE '2024-06-30')) - month(signup_date) AS m
    FROM customers
)
SELECT cohort_month, plan_tier, CAST(count(*) AS BIGINT) AS cohort_size,
       CAST(count(*) FILTER (WHERE m >= 1) AS DOUBLE) * 100.0 / count(*) AS retention_pct_m1,
       CAST(count(*) FILTER (WHERE m >= 3) AS DOUBLE) * 100.0 / count(*) AS retention_pct_m3,
       CAST(count(*) FILTER (WHERE m >= 6) AS DOUBLE) * 100.0 / count(*) AS retention_pct_m6,
       CAST(count(*) FILTER (WHERE m >= 12) AS DOUBLE) * 100.0 / count(*) AS retention_pct_m12
FROM life
GROUP BY cohort_month, plan_tier
ORDER BY cohort_month, plan_tier NULLS FIRST
