-- Each day's payments beside the latest MRR level on or before that day.
WITH c AS (
  SELECT customer_id, event_date, sum(amount) AS charge FROM (SELECT DISTINCT * FROM revenue_events)
  WHERE event_type = 'payment' AND amount IS NOT NULL GROUP BY ALL
), g AS (
  SELECT c.customer_id, c.event_date, charge, arg_max(mrr_amount, (s.event_date, subscription_id)) AS agreed
  FROM c JOIN subscriptions s ON s.customer_id = c.customer_id AND s.event_date <= c.event_date AND mrr_amount IS NOT NULL
  GROUP BY ALL
)
SELECT customer_id, count(*) AS charges, CAST(sum(charge) AS DECIMAL(28,2)) AS billed_amount, CAST(sum(agreed) AS DECIMAL(28,2)) AS agreed_amount,
       CAST(sum(greatest(agreed - charge, 0)) AS DECIMAL(28,2)) AS underbilled_amount,
       CAST(sum(greatest(charge - agreed, 0)) AS DECIMAL(28,2)) AS overbilled_amount,
       CAST(arg_max(agreed - charge, event_date) AS DECIMAL(28,2)) AS latest_gap
FROM g GROUP BY customer_id
