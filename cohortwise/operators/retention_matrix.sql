-- Retention heatmap over all tiers: percent of each signup month active at ages 0..18.
WITH life AS (
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
           12 * (year(coalesce(churn_date, DATE '2024-06-30')) - year(signup_date))
             + month(coalesce(churn_date, DATE '2024-06-30')) - month(signup_date) AS m
    FROM customers
)
SELECT cohort_month,
       CAST(count(*) FILTER (WHERE m >= 0) AS DOUBLE) * 100.0 / count(*) AS m0,
       CAST(count(*) FILTER (WHERE m >= 1) AS DOUBLE) * 100.0 / count(*) AS m1,
       CAST(count(*) FILTER (WHERE m >= 2) AS DOUBLE) * 100.0 / count(*) AS m2,
       CAST(count(*) FILTER (WHERE m >= 3) AS DOUBLE) * 100.0 / count(*) AS m3,
       CAST(count(*) FILTER (WHERE m >= 4) AS DOUBLE) * 100.0 / count(*) AS m4,
       CAST(count(*) FILTER (WHERE m >= 5) AS DOUBLE) * 100.0 / count(*) AS m5,
       CAST(count(*) FILTER (WHERE m >= 6) AS DOUBLE) * 100.0 / count(*) AS m6,
       CAST(count(*) FILTER (WHERE m >= 7) AS DOUBLE) * 100.0 / count(*) AS m7,
       CAST(count(*) FILTER (WHERE m >= 8) AS DOUBLE) * 100.0 / count(*) AS m8,
       CAST(count(*) FILTER (WHERE m >= 9) AS DOUBLE) * 100.0 / count(*) AS m9,
       CAST(count(*) FILTER (WHERE m >= 10) AS DOUBLE) * 100.0 / count(*) AS m10,
       CAST(count(*) FILTER (WHERE m >= 11) AS DOUBLE) * 100.0 / count(*) AS m11,
       CAST(count(*) FILTER (WHERE m >= 12) AS DOUBLE) * 100.0 / count(*) AS m12,
       CAST(count(*) FILTER (WHERE m >= 13) AS DOUBLE) * 100.0 / count(*) AS m13,
       CAST(count(*) FILTER (WHERE m >= 14) AS DOUBLE) * 100.0 / count(*) AS m14,
       CAST(count(*) FILTER (WHERE m >= 15) AS DOUBLE) * 100.0 / count(*) AS m15,
       CAST(count(*) FILTER (WHERE m >= 16) AS DOUBLE) * 100.0 / count(*) AS m16,
       CAST(count(*) FILTER (WHERE m >= 17) AS DOUBLE) * 100.0 / count(*) AS m17,
       CAST(count(*) FILTER (WHERE m >= 18) AS DOUBLE) * 100.0 / count(*) AS m18
FROM life
GROUP BY cohort_month
ORDER BY cohort_month
