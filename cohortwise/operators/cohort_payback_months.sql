-- Months until the revenue of each signup month and first-touch channel covers its accounts' touch costs.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints),
r AS (SELECT DISTINCT * FROM revenue_events),
acct AS (
    SELECT c.customer_id, CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month,
           arg_min(struct_pack(channel := t.channel), struct_pack(d := t.touchpoint_date, i := t.touchpoint_id)).channel AS first_channel,
           sum(t.cost) AS spend
    FROM customers c JOIN t ON t.customer_id = c.customer_id GROUP BY ALL
),
g AS (
    SELECT cohort_month, first_channel, count(*) AS accounts, sum(spend) AS total_spend FROM acct GROUP BY ALL
),
paid AS (
    SELECT a.cohort_month, a.first_channel, r.event_date, r.amount FROM acct a JOIN r ON r.customer_id = a.customer_id
),
by_month AS (
    SELECT g.cohort_month, g.first_channel, m.m, coalesce(sum(p.amount), 0) AS so_far
    FROM g CROSS JOIN range(0, 60) m(m)
    LEFT JOIN paid p ON p.cohort_month = g.cohort_month AND p.first_channel IS NOT DISTINCT FROM g.first_channel
         AND p.event_date < g.cohort_month + to_months(CAST(m.m + 1 AS INTEGER))
    GROUP BY ALL
)
SELECT g.cohort_month, g.first_channel, g.accounts, CAST(g.total_spend AS DECIMAL(28,2)) AS total_spend,
       CAST(coalesce((SELECT sum(p.amount) FROM paid p WHERE p.cohort_month = g.cohort_month
                      AND p.first_channel IS NOT DISTINCT FROM g.first_channel), 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST((SELECT min(b.m) FROM by_month b WHERE b.cohort_month = g.cohort_month
             AND b.first_channel IS NOT DISTINCT FROM g.first_channel AND b.so_far >= g.total_spend) AS INTEGER) AS payback_months
FROM g
