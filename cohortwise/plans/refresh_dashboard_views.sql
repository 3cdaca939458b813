-- Rows published by the dashboard refresh for each of its three tables.
SELECT 'vw_cohort_retention' AS view_name, CAST(count(*) AS BIGINT) AS "rows" FROM (
WITH life AS (
    SELECT plan_tier,
           CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
           CAST(12 * (year(coalesce(churn_date, DATE '2024-06-30')) - year(signup_date))
                + month(coalesce(churn_date, DATE '2024-06-30')) - month(signup_date) AS INTEGER) AS months_active
    FROM customers
),
ages AS (SELECT CAST(range AS INTEGER) AS months_since_signup FROM range(0, 19))
SELECT l.cohort_month,
       a.months_since_signup,
       l.plan_tier,
       CAST(count(*) AS BIGINT) AS cohort_size,
       CAST(count(*) FILTER (WHERE l.months_active >= a.months_since_signup) AS BIGINT) AS retained_count,
       CAST(count(*) FILTER (WHERE l.months_active >= a.months_since_signup) AS DOUBLE) * 100.0 / count(*) AS retention_pct
FROM life l CROSS JOIN ages a
GROUP BY l.cohort_month, a.months_since_signup, l.plan_tier
) published
UNION ALL
SELECT 'vw_unit_economics' AS view_name, CAST(count(*) AS BIGINT) AS "rows" FROM (
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints),
r AS (SELECT DISTINCT * FROM revenue_events),
a AS (SELECT customer_id, sum(amount) AS total_revenue FROM r GROUP BY customer_id),
spend AS (
    SELECT t.channel, c.plan_tier,
           CAST(sum(t.cost) AS DECIMAL(28,2)) AS total_spend,
           count(DISTINCT t.customer_id) AS n,
           CAST(sum(t.cost) AS DOUBLE) / count(DISTINCT t.customer_id) AS cac
    FROM t JOIN customers c ON c.customer_id = t.customer_id
    GROUP BY 1, 2
),
ltv AS (
    SELECT t.channel, c.plan_tier, avg(a.total_revenue) AS avg_ltv
    FROM t JOIN customers c ON c.customer_id = t.customer_id JOIN a ON a.customer_id = t.customer_id
    GROUP BY 1, 2
),
j AS (
    SELECT s.channel, s.plan_tier, s.total_spend, CAST(s.n AS BIGINT) AS customers_acquired, s.cac, l.avg_ltv,
           CASE WHEN s.cac > 0 THEN l.avg_ltv / s.cac ELSE CAST(0 AS DOUBLE) END AS ltv_cac_ratio
    FROM spend s LEFT JOIN ltv l
      ON l.channel IS NOT DISTINCT FROM s.channel AND l.plan_tier IS NOT DISTINCT FROM s.plan_tier
)
SELECT *, CASE WHEN ltv_cac_ratio >= 3 THEN 'Healthy' WHEN ltv_cac_ratio >= 1 THEN 'Warning' ELSE 'Unhealthy' END AS health_status
FROM j
) published
UNION ALL
SELECT 'vw_attribution_comparison' AS view_name, CAST(count(*) AS BIGINT) AS "rows" FROM (
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints),
r AS (SELECT DISTINCT * FROM revenue_events),
a AS (SELECT customer_id, sum(amount) AS rev FROM r GROUP BY customer_id),
kt AS (
    SELECT t.touchpoint_id, t.customer_id, t.channel, t.touchpoint_date, c.signup_date, c.plan_tier, CAST(a.rev AS DOUBLE) AS rev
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
SELECT 'First Touch' AS attribution_model, channel, plan_tier, sum(w_first * rev) AS attributed_revenue,
       CAST(sum(w_first) AS BIGINT) AS attributed_customers
FROM w WHERE w_first > 0 GROUP BY channel, plan_tier
UNION ALL
SELECT 'Last Touch', channel, plan_tier, sum(w_last * rev), CAST(sum(w_last) AS BIGINT)
FROM w WHERE w_last > 0 GROUP BY channel, plan_tier
UNION ALL
SELECT 'Linear', channel, plan_tier, sum(w_linear * rev), CAST(floor(round(sum(w_linear), 6)) AS BIGINT)
FROM w GROUP BY channel, plan_tier
UNION ALL
SELECT 'Time Decay', channel, plan_tier, sum(w_decay * rev), CAST(floor(round(sum(w_decay), 6)) AS BIGINT)
FROM d WHERE w_decay > 0 GROUP BY channel, plan_tier
) published
