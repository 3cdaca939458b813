-- Time-decay attribution, seven-day half-life, weights normalised per account.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints),
r AS (SELECT DISTINCT * FROM revenue_events),
a AS (SELECT customer_id, sum(amount) AS rev FROM r GROUP BY customer_id),
kt AS (
    SELECT t.customer_id, t.channel, t.touchpoint_date, c.signup_date, CAST(a.rev AS DOUBLE) AS rev
    FROM t JOIN customers c ON c.customer_id = t.customer_id JOIN a ON a.customer_id = t.customer_id
),
d AS (
    SELECT *, CASE WHEN sum(pow(0.5, (signup_date - touchpoint_date) / 7.0)) OVER (PARTITION BY customer_id) = 0 THEN NULL
                   ELSE pow(0.5, (signup_date - touchpoint_date) / 7.0) / sum(pow(0.5, (signup_date - touchpoint_date) / 7.0)) OVER (PARTITION BY customer_id) END AS w_decay
    FROM kt
)
SELECT channel, sum(w_decay * rev) AS attributed_revenue, CAST(floor(round(sum(w_decay), 6)) AS BIGINT) AS attributed_customers
FROM d GROUP BY channel
