-- Each payment spread over 30 days, one row per day, then summed by month and tier.
WITH r AS (
  SELECT plan_tier, event_date, amount, event_type = 'payment' AS spread
  FROM (SELECT DISTINCT * FROM revenue_events) JOIN customers USING (customer_id) WHERE amount IS NOT NULL
), parts AS (
  SELECT plan_tier, event_date + CAST(i AS INTEGER) AS day, amount AS part, CASE WHEN i = 0 THEN amount ELSE 0 END AS billed
  FROM r CROSS JOIN range(30) AS d(i) WHERE spread
  UNION ALL SELECT plan_tier, event_date, 30 * amount, amount FROM r WHERE NOT spread
), m AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, plan_tier, sum(billed) AS billed, CAST(sum(part) * 100 AS HUGEINT) AS earned
  FROM parts GROUP BY ALL
), s AS (
  SELECT *, sum(CAST(billed * 3000 AS HUGEINT) - earned) OVER (PARTITION BY plan_tier ORDER BY month) AS owed FROM m
)
-- Thirtieths of a cent, rounded half away from zero.
SELECT month, plan_tier, CAST(billed AS DECIMAL(28,2)) AS billed_amount,
       CAST(CAST(sign(earned) * ((abs(earned) + 15) // 30) AS DECIMAL(28,2)) / 100 AS DECIMAL(28,2)) AS earned_amount,
       CAST(CAST(sign(owed) * ((abs(owed) + 15) // 30) AS DECIMAL(28,2)) / 100 AS DECIMAL(28,2)) AS deferred_amount
FROM s
