-- Retention milestones of accounts grouped by the channel of their earliest touch.
WITH touches AS (SELECT DISTINCT * FROM marketing_touchpoints),
ranked AS (
    SELECT t.customer_id, t.channel,
           row_number() OVER (PARTITION BY t.customer_id ORDER BY t.touchpoint_date, t.touchpoint_id) AS rn
    FROM touches t JOIN customers c ON c.customer_id = t.customer_id
),
life AS (
    SELECT r.channel AS first_channel,
           12 * (year(coalesce(c.churn_date, DATE '2024-06-30')) - year(c.signup_date))
             + month(coalesce(c.churn_date, DATE '2024-06-30')) - month(c.signup_date) AS m
    FROM ranked r JOIN customers c ON c.customer_id = r.customer_id
    WHERE r.rn = 1
)
SELECT first_channel, CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE m >= 1) AS DOUBLE) * 100.0 / count(*) AS retention_pct_m1,
       CAST(count(*) FILTER (WHERE m >= 3) AS DOUBLE) * 100.0 / count(*) AS retention_pct_m3,
       CAST(count(*) FILTER (WHERE m >= 6) AS DOUBLE) * 100.0 / count(*) AS retention_pct_m6,
       CAST(count(*) FILTER (WHERE m >= 12) AS DOUBLE) * 100.0 / count(*) AS retention_pct_m12
FROM life
GROUP BY first_channel
