-- One profile row per account: lifetime, revenue, journey summary and current MRR.
WITH r AS (SELECT DISTINCT * FROM revenue_events),
t AS (SELECT DISTINCT * FROM marketing_touchpoints WHERE customer_id IS NOT NULL),
s AS (SELECT DISTINCT * FROM subscriptions),
a AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue, count(*) AS payment_count FROM r GROUP BY 1),
j AS (SELECT customer_id, count(*) AS touch_count, CAST(sum(cost) AS DECIMAL(28,2)) AS touch_cost FROM t GROUP BY 1),
f AS (
    SELECT customer_id, channel AS first_channel FROM (
        SELECT customer_id, channel, row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date, touchpoint_id) AS rn FROM t
    ) WHERE rn = 1
),
l AS (
    SELECT customer_id, channel AS last_channel FROM (
        SELECT customer_id, channel, row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date DESC, touchpoint_id DESC) AS rn FROM t
    ) WHERE rn = 1
),
m AS (
    SELECT customer_id, mrr_amount AS current_mrr FROM (
        SELECT customer_id, mrr_amount, row_number() OVER (PARTITION BY customer_id ORDER BY event_date DESC, subscription_id DESC) AS rn
        FROM s WHERE mrr_amount IS NOT NULL
    ) WHERE rn = 1
)
SELECT c.customer_id, c.plan_tier, c.industry,
       CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month,
       CAST(12 * (year(coalesce(c.churn_date, DATE '2024-06-30')) - year(c.signup_date))
            + month(coalesce(c.churn_date, DATE '2024-06-30')) - month(c.signup_date) AS INTEGER) AS months_active,
       a.total_revenue, CAST(coalesce(a.payment_count, 0) AS BIGINT) AS payment_count,
       CAST(coalesce(j.touch_count, 0) AS BIGINT) AS touch_count, j.touch_cost,
       f.first_channel, l.last_channel, m.current_mrr
FROM customers c
LEFT JOIN a ON a.customer_id = c.customer_id
LEFT JOIN j ON j.customer_id = c.customer_id
LEFT JOIN f ON f.customer_id = c.customer_id
LEFT JOIN l ON l.customer_id = c.customer_id
LEFT JOIN m ON m.customer_id = c.customer_id
