-- Unit economics per channel and tier: spend side and LTV side joined, ratio and health flag.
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
