-- Kaplan-Meier survival per tier: one minus the loss rate of each month, multiplied up.
WITH a AS (
  SELECT plan_tier, is_churned = 1 AND churn_date <= DATE '2024-06-30' AS lost,
         datediff('month', signup_date, CASE WHEN is_churned = 1 THEN least(churn_date, DATE '2024-06-30') ELSE DATE '2024-06-30' END) AS age
  FROM customers
  WHERE signup_date <= DATE '2024-06-30' AND NOT (is_churned = 1 AND (churn_date IS NULL OR churn_date < signup_date))
), months AS (
  SELECT plan_tier, unnest(range(max(age) + 1)) AS m FROM a GROUP BY plan_tier
), c AS (
  SELECT months.plan_tier, m, count(*) FILTER (age >= m) AS at_risk, count(*) FILTER (age = m AND lost) AS lost
  FROM months JOIN a ON a.plan_tier IS NOT DISTINCT FROM months.plan_tier GROUP BY months.plan_tier, m
)
SELECT plan_tier, CAST(m AS INTEGER) AS months_since_signup, at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY plan_tier ORDER BY m) AS survival
FROM c
