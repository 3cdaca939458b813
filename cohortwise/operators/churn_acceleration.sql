-- Churned accounts per month and tier, and the change from the tier's previous churn month.
WITH monthly AS (
    SELECT CAST(date_trunc('month', churn_date) AS DATE) AS churn_month, plan_tier,
           CAST(count(*) AS BIGINT) AS churned_count
    FROM customers
    WHERE is_churned = 1 AND churn_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT churn_month, plan_tier, churned_count,
       lag(churned_count) OVER (PARTITION BY plan_tier ORDER BY churn_month) AS prev_month_churn,
       churned_count - lag(churned_count) OVER (PARTITION BY plan_tier ORDER BY churn_month) AS churn_acceleration
FROM monthly
ORDER BY plan_tier NULLS FIRST, churn_month
