-- Per-account revenue table after every batch, equal to one pass over the whole table.
WITH r AS (SELECT DISTINCT * FROM revenue_events)
SELECT customer_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS payment_count, max(event_date) AS last_event_date
FROM r GROUP BY customer_id
