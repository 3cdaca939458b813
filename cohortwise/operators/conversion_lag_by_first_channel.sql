-- Days from the first touch to signup, by first-touch channel.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints),
ranked AS (
    SELECT t.channel, CAST(c.signup_date - t.touchpoint_date AS INTEGER) AS lag_days,
           row_number() OVER (PARTITION BY t.customer_id ORDER BY t.touchpoint_date, t.touchpoint_id) AS rn
    FROM t JOIN customers c ON c.customer_id = t.customer_id
)
SELECT channel AS first_channel, CAST(count(*) AS BIGINT) AS accounts, avg(lag_days) AS avg_lag_days,
       min(lag_days) AS min_lag_days, max(lag_days) AS max_lag_days
FROM ranked WHERE rn = 1
GROUP BY channel
