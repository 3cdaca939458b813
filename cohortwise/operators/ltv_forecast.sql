-- Paid revenue plus current MRR times the chance of still being a customer in each of the next 12 months.
WITH a AS (
  SELECT customer_id, plan_tier, is_churned = 1 AND churn_date <= DATE '2024-06-30' AS lost,
         datediff('month', signup_date, CASE WHEN is_churned = 1 THEN least(churn_date, DATE '2024-06-30') ELSE DATE '2024-06-30' END) AS age
  FROM customers
  WHERE signup_date <= DATE '2024-06-30' AND NOT (is_churned = 1 AND (churn_date IS NULL OR churn_date < signup_date))
), months AS (
  SELECT plan_tier, unnest(range(max(age) + 1)) AS m FROM a GROUP BY plan_tier
), c AS (
  SELECT months.plan_tier, m, count(*) FILTER (age >= m) AS at_risk, count(*) FILTER (age = m AND lost) AS lost
  FROM months JOIN a ON a.plan_tier IS NOT DISTINCT FROM months.plan_tier GROUP BY months.plan_tier, m
), beyond AS (
  SELECT plan_tier, sum(lost) / sum(at_risk) AS rate FROM c GROUP BY plan_tier
), steps AS (
  SELECT months.plan_tier, months.m AS age, k, 1 - coalesce(c.lost / c.at_risk, beyond.rate) AS keep
  FROM months CROSS JOIN range(1, 13) AS r(k)
  JOIN beyond ON beyond.plan_tier IS NOT DISTINCT FROM months.plan_tier
  LEFT JOIN c ON c.plan_tier IS NOT DISTINCT FROM months.plan_tier AND c.m = months.m + k
), stay AS (
  SELECT plan_tier, age, k, product(keep) OVER (PARTITION BY plan_tier, age ORDER BY k) AS s FROM steps
), ahead AS (
  SELECT plan_tier, age, sum(s) AS total, min(s) AS last FROM stay GROUP BY plan_tier, age
), mrr AS (
  SELECT customer_id, arg_max(mrr_amount, (event_date, subscription_id)) AS mrr FROM subscriptions
  WHERE mrr_amount IS NOT NULL AND event_date <= DATE '2024-06-30' GROUP BY customer_id
), paid AS (
  SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM revenue_events)
  WHERE event_date <= DATE '2024-06-30' GROUP BY customer_id
)
SELECT a.customer_id, a.plan_tier, CAST(coalesce(mrr, 0) AS DECIMAL(18,2)) AS current_mrr, last AS retention_12m,
       CAST(coalesce(mrr, 0) AS DOUBLE) * total AS expected_revenue, CAST(coalesce(paid, 0) AS DECIMAL(28,2)) AS paid_revenue,
       CAST(coalesce(paid, 0) AS DOUBLE) + CAST(coalesce(mrr, 0) AS DOUBLE) * total AS forecast_ltv
FROM a JOIN ahead ON ahead.plan_tier IS NOT DISTINCT FROM a.plan_tier AND ahead.age = a.age
LEFT JOIN mrr USING (customer_id) LEFT JOIN paid USING (customer_id)
WHERE NOT coalesce(a.lost, false)
