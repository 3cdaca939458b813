-- Linear attribution: each touch of a paying account gets 1/n of it; customers not read.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints),
r AS (SELECT DISTINCT * FROM revenue_events),
a AS (SELECT customer_id, sum(amount) AS rev FROM r GROUP BY customer_id),
w AS (
    SELECT customer_id, channel, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY customer_id) AS w
    FROM t WHERE customer_id IS NOT NULL
)
SELECT w.channel, sum(w.w) AS weighted_conversions, sum(w.w * CAST(a.rev AS DOUBLE)) AS attributed_revenue
FROM w JOIN a ON a.customer_id = w.customer_id
GROUP BY w.channel
ORDER BY attributed_revenue DESC
