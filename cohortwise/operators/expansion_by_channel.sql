-- Expansion and contraction MRR of known touched accounts per month and first-touch channel, zeros included.
WITH s AS (SELECT DISTINCT * FROM subscriptions WHERE mrr_amount IS NOT NULL),
t AS (SELECT DISTINCT * FROM marketing_touchpoints WHERE customer_id IN (SELECT customer_id FROM customers)),
f AS (
    SELECT customer_id, channel AS first_channel FROM t
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date, touchpoint_id) = 1
),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2022-12-01', DATE '2024-06-01', INTERVAL 1 MONTH) t(m)),
level AS (
    SELECT mo.month, f.customer_id, f.first_channel,
           coalesce(arg_max(s.mrr_amount, struct_pack(d := s.event_date, i := s.subscription_id)), 0) AS cur
    FROM months mo CROSS JOIN f LEFT JOIN s ON s.customer_id = f.customer_id AND s.event_date <= last_day(mo.month)
    GROUP BY ALL
),
moves AS (SELECT *, lag(cur) OVER (PARTITION BY customer_id ORDER BY month) AS prev FROM level)
SELECT month, first_channel, CAST(sum(prev) AS DECIMAL(28,2)) AS opening_mrr,
       CAST(coalesce(sum(cur - prev) FILTER (WHERE prev > 0 AND cur > prev), 0) AS DECIMAL(28,2)) AS expansion_mrr,
       CAST(coalesce(sum(prev - cur) FILTER (WHERE cur > 0 AND cur < prev), 0) AS DECIMAL(28,2)) AS contraction_mrr,
       count(*) FILTER (WHERE prev > 0 AND cur > prev) AS expanding_accounts,
       count(*) FILTER (WHERE cur > 0 AND cur < prev) AS contracting_accounts
FROM moves WHERE month >= DATE '2023-01-01' GROUP BY month, first_channel
