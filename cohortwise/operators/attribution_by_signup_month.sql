-- Four attribution models in long form per channel and signup month of known paying accounts.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints),
r AS (SELECT DISTINCT * FROM revenue_events),
a AS (SELECT customer_id, sum(amount) AS rev FROM r GROUP BY customer_id),
kt AS (
    SELECT t.touchpoint_id, t.customer_id, t.channel, t.touchpoint_date, c.signup_date, CAST(date_trunc('month', c.signup_date) AS DATE) AS signup_month, CAST(a.rev AS DOUBLE) AS rev
    FROM t JOIN customers c ON c.customer_id = t.customer_id JOIN a ON a.customer_id = t.customer_id
),
w AS (
    SELECT *,
           CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date, touchpoint_id) = 1 THEN 1.0 ELSE 0.0 END AS w_first,
           CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date DESC, touchpoint_id DESC) = 1 THEN 1.0 ELSE 0.0 END AS w_last,
           CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY customer_id) AS w_linear
    FROM kt
),
d AS (
    SELECT *, CASE WHEN sum(pow(0.5, (signup_date - touchpoint_date) / 7.0)) OVER (PARTITION BY customer_id) = 0 THEN NULL
                   ELSE pow(0.5, (signup_date - touchpoint_date) / 7.0) / sum(pow(0.5, (signup_date - touchpoint_date) / 7.0)) OVER (PARTITION BY customer_id) END AS w_decay
    FROM kt
)
SELECT 'First Touch' AS attribution_model, channel, signup_month, sum(w_first * rev) AS attributed_revenue,
       CAST(sum(w_first) AS BIGINT) AS attributed_customers
FROM w WHERE w_first > 0 GROUP BY channel, signup_month
UNION ALL
SELECT 'Last Touch', channel, signup_month, sum(w_last * rev), CAST(sum(w_last) AS BIGINT)
FROM w WHERE w_last > 0 GROUP BY channel, signup_month
UNION ALL
SELECT 'Linear', channel, signup_month, sum(w_linear * rev), CAST(floor(round(sum(w_linear), 6)) AS BIGINT)
FROM w GROUP BY channel, signup_month
UNION ALL
SELECT 'Time Decay', channel, signup_month, sum(w_decay * rev), CAST(floor(round(sum(w_decay), 6)) AS BIGINT)
FROM d WHERE w_decay > 0 GROUP BY channel, signup_month
