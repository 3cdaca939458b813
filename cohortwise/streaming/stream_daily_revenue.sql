-- Daily revenue per event type over on-time payments (arrived within 30 days of their day's midnight UTC).
WITH r AS (SELECT DISTINCT * FROM revenue_events)
SELECT event_date, event_type, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT customer_id) AS BIGINT) AS accounts
FROM r
WHERE ingested_at <= timezone('UTC', CAST(event_date AS TIMESTAMP)) + INTERVAL 30 DAY
GROUP BY event_date, event_type
