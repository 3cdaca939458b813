-- Monthly MRR bridge from every account's month-end level in each month and the month before.
WITH s AS (SELECT DISTINCT * FROM subscriptions WHERE mrr_amount IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2022-12-01', DATE '2024-06-01', INTERVAL 1 MONTH) t(m)),
accts AS (SELECT DISTINCT customer_id FROM s),
st AS (
    SELECT mo.month, s.customer_id, s.mrr_amount,
           row_number() OVER (PARTITION BY mo.month, s.customer_id ORDER BY s.event_date DESC, s.subscription_id DESC) AS rn
    FROM months mo JOIN s ON s.event_date <= last_day(mo.month)
),
lvl AS (
    SELECT mo.month, a.customer_id, coalesce(st.mrr_amount, 0) AS mrr
    FROM months mo CROSS JOIN accts a
    LEFT JOIN st ON st.month = mo.month AND st.customer_id = a.customer_id AND st.rn = 1
),
pc AS (
    SELECT cur.month, prev.mrr AS p, cur.mrr AS c
    FROM lvl cur JOIN lvl prev
      ON prev.customer_id = cur.customer_id AND prev.month = CAST(cur.month - INTERVAL 1 MONTH AS DATE)
),
agg AS (
    SELECT month,
           coalesce(sum(CASE WHEN p = 0 AND c > 0 THEN c END), 0) AS n,
           coalesce(sum(CASE WHEN p > 0 AND c > p THEN c - p END), 0) AS e,
           coalesce(sum(CASE WHEN c > 0 AND c < p THEN p - c END), 0) AS k,
           coalesce(sum(CASE WHEN p > 0 AND c = 0 THEN p END), 0) AS x
    FROM pc GROUP BY month
)
SELECT month, CAST(n AS DECIMAL(28,2)) AS new_mrr, CAST(e AS DECIMAL(28,2)) AS expansion_mrr,
       CAST(k AS DECIMAL(28,2)) AS contraction_mrr, CAST(x AS DECIMAL(28,2)) AS churned_mrr,
       CAST(n + e - k - x AS DECIMAL(28,2)) AS net_change
FROM agg ORDER BY month
