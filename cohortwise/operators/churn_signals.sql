-- Churn within 90 days of month ends that follow a signal, against month ends that don't, per tier.
WITH days AS (
  SELECT last_day(CAST(m AS DATE)) AS d FROM range(DATE '2023-01-01', DATE '2024-04-01', INTERVAL 1 MONTH) AS r(m)
), cases AS (
  SELECT d, customer_id, plan_tier, is_churned = 1 AND churn_date <= d + 90 AS churned
  FROM days JOIN customers ON signup_date <= d WHERE is_churned <> 1 OR churn_date > d
), events AS (
  SELECT customer_id, event_type, event_date FROM subscriptions WHERE event_type IN ('upgrade', 'downgrade')
  UNION SELECT customer_id, event_type, event_date FROM revenue_events WHERE event_type IN ('refund', 'payment')
), marked AS (
  SELECT DISTINCT d, customer_id, event_type FROM days
  JOIN events ON event_date BETWEEN d - CASE event_type WHEN 'payment' THEN 29 ELSE 89 END AND d
), flags AS (
  SELECT s.signal, plan_tier, coalesce(churned, false) AS churned, (m.customer_id IS NOT NULL) <> (s.signal = 'missed_payment') AS hit
  FROM cases CROSS JOIN (VALUES ('downgrade', 'downgrade'), ('upgrade', 'upgrade'), ('refund', 'refund'), ('missed_payment', 'payment')) AS s(signal, event_type)
  LEFT JOIN marked m ON m.d = cases.d AND m.customer_id = cases.customer_id AND m.event_type = s.event_type
), shares AS (
  SELECT signal, plan_tier, count(*) FILTER (hit) AS cases_with, avg(CAST(churned AS INTEGER)) FILTER (hit) AS churn_with,
         count(*) FILTER (NOT hit) AS cases_without, avg(CAST(churned AS INTEGER)) FILTER (NOT hit) AS churn_without
  FROM flags GROUP BY signal, plan_tier
)
SELECT *, churn_with / nullif(churn_without, 0) AS lift FROM shares
