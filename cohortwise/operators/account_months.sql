-- Every account in every month since signup, and in other months with revenue events.
WITH r AS (
  SELECT customer_id, CAST(date_trunc('month', event_date) AS DATE) AS month, sum(amount) AS revenue, count(*) FILTER (event_type = 'payment') AS payments
  FROM (SELECT DISTINCT * FROM revenue_events) GROUP BY ALL
), cells AS (
  SELECT customer_id, CAST(m AS DATE) AS month FROM customers JOIN range(DATE '2010-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) AS t(m) ON m >= date_trunc('month', signup_date)
  UNION SELECT customer_id, month FROM r
), mrr AS (
  SELECT cells.customer_id, month, arg_max(mrr_amount, (event_date, subscription_id)) AS mrr
  FROM cells JOIN subscriptions s ON s.customer_id = cells.customer_id AND event_date <= last_day(month) AND mrr_amount IS NOT NULL GROUP BY ALL
), a AS (
  SELECT *, datediff('month', signup_date, month) AS age, datediff('month', signup_date, coalesce(churn_date, DATE '2024-06-30')) AS months_active
  FROM cells JOIN customers USING (customer_id)
)
SELECT customer_id, month, CAST(age AS INTEGER) AS months_since_signup, CAST(coalesce(mrr, 0) AS DECIMAL(18,2)) AS mrr,
       CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue, coalesce(payments, 0) AS payments, age BETWEEN 0 AND months_active AS retained
FROM a LEFT JOIN r USING (customer_id, month) LEFT JOIN mrr USING (customer_id, month)
