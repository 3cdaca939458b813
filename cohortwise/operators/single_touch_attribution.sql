-- First-touch and last-touch credit per channel over known paying accounts.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints),
r AS (SELECT DISTINCT * FROM revenue_events),
a AS (SELECT customer_id, sum(amount) AS rev FROM r GROUP BY customer_id),
kt AS (
    SELECT t.* FROM t JOIN customers c ON c.customer_id = t.customer_id
),
ranked AS (
    SELECT customer_id, channel,
           row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date, touchpoint_id) AS rn_first,
           row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date DESC, touchpoint_id DESC) AS rn_last
    FROM kt
)
SELECT 'First Touch' AS model, k.channel, CAST(count(*) AS BIGINT) AS attributed_customers,
       CAST(sum(a.rev) AS DECIMAL(28,2)) AS attributed_revenue
FROM ranked k JOIN a ON a.customer_id = k.customer_id WHERE rn_first = 1 GROUP BY k.channel
UNION ALL
SELECT 'Last Touch', k.channel, CAST(count(*) AS BIGINT), CAST(sum(a.rev) AS DECIMAL(28,2))
FROM ranked k JOIN a ON a.customer_id = k.customer_id WHERE rn_last = 1 GROUP BY k.channel
ORDER BY model, attributed_revenue DESC
