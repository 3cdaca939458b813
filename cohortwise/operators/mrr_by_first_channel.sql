-- Month-end MRR and accounts with positive MRR per month and first-touch channel of known touched accounts.
WITH s AS (SELECT DISTINCT * FROM subscriptions WHERE mrr_amount IS NOT NULL),
t AS (SELECT DISTINCT * FROM marketing_touchpoints WHERE customer_id IN (SELECT customer_id FROM customers)),
f AS (
    SELECT customer_id, channel AS first_channel FROM (
        SELECT customer_id, channel, row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date, touchpoint_id) AS rn FROM t
    ) WHERE rn = 1
),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2023-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) t(m)),
cur AS (
    SELECT mo.month, s.customer_id, s.mrr_amount,
           row_number() OVER (PARTITION BY mo.month, s.customer_id ORDER BY s.event_date DESC, s.subscription_id DESC) AS rn
    FROM months mo JOIN s ON s.event_date <= last_day(mo.month)
)
SELECT cur.month, f.first_channel, CAST(sum(cur.mrr_amount) AS DECIMAL(28,2)) AS mrr,
       CAST(count(*) FILTER (WHERE cur.mrr_amount > 0) AS BIGINT) AS active_accounts
FROM cur JOIN f ON f.customer_id = cur.customer_id
WHERE cur.rn = 1
GROUP BY cur.month, f.first_channel
