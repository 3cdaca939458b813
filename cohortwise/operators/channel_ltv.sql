-- Touch-weighted mean lifetime revenue of paying known accounts per channel.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints),
r AS (SELECT DISTINCT * FROM revenue_events),
a AS (SELECT customer_id, sum(amount) AS total_revenue FROM r GROUP BY customer_id)
SELECT t.channel, avg(a.total_revenue) AS avg_ltv
FROM t JOIN customers c ON c.customer_id = t.customer_id
       JOIN a ON a.customer_id = t.customer_id
GROUP BY t.channel
