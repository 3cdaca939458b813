-- Every account active at a month end, its features from rows known by then, and churn in the next 90 days.
WITH days AS (
  SELECT last_day(CAST(m AS DATE)) AS snapshot_date FROM range(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) AS r(m)
), a AS (
  SELECT snapshot_date, c.*, CASE WHEN is_churned = 1 THEN churn_date END AS end_date
  FROM days JOIN customers c ON signup_date <= snapshot_date
  WHERE is_churned <> 1 OR churn_date > snapshot_date
), s AS (
  SELECT snapshot_date, customer_id, count(*) FILTER (event_type IN ('upgrade', 'downgrade')) AS changes, avg(mrr_amount) AS avg_mrr
  FROM days JOIN (SELECT DISTINCT * FROM subscriptions) ON event_date <= snapshot_date GROUP BY ALL
), r AS (
  SELECT snapshot_date, customer_id, sum(amount) AS paid, max(event_date) AS last_paid
  FROM days JOIN (SELECT DISTINCT * FROM revenue_events)
    ON event_date <= snapshot_date AND ingested_at < timezone('UTC', CAST(snapshot_date + 1 AS TIMESTAMP)) GROUP BY ALL
)
SELECT a.snapshot_date, a.customer_id, CAST((a.snapshot_date - signup_date) // 30 AS INTEGER) AS tenure_months,
       CAST(CASE plan_tier WHEN 'Starter' THEN 1 WHEN 'Growth' THEN 2 WHEN 'Enterprise' THEN 3 ELSE 0 END AS INTEGER) AS plan_numeric,
       coalesce(changes, 0) AS plan_change_count, coalesce(avg_mrr, 0) AS avg_mrr, CAST(coalesce(paid, 0) AS DOUBLE) AS total_revenue,
       CAST(coalesce(a.snapshot_date - last_paid, 0) AS INTEGER) AS days_since_last_payment,
       CAST(CASE WHEN a.snapshot_date + 90 <= DATE '2024-06-30' THEN coalesce(end_date <= a.snapshot_date + 90, false) END AS INTEGER) AS churned_next_90
FROM a LEFT JOIN s USING (snapshot_date, customer_id) LEFT JOIN r USING (snapshot_date, customer_id)
