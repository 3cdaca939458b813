-- CAC beside touch-weighted LTV per channel, best LTV to CAC ratio first.
SELECT channel, cac, avg_ltv, ltv_cac_ratio FROM (
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints),
r AS (SELECT DISTINCT * FROM revenue_events),
a AS (SELECT customer_id, sum(amount) AS total_revenue FROM r GROUP BY customer_id),
spend AS (
    SELECT channel, CAST(sum(cost) AS DECIMAL(28,2)) AS total_spend, count(DISTINCT customer_id) AS n,
           CASE WHEN count(DISTINCT customer_id) > 0 THEN CAST(sum(cost) AS DOUBLE) / count(DISTINCT customer_id)
                ELSE CAST(0 AS DOUBLE) END AS cac
    FROM t GROUP BY channel
),
ltv AS (
    SELECT t.channel, avg(a.total_revenue) AS avg_ltv
    FROM t JOIN customers c ON c.customer_id = t.customer_id JOIN a ON a.customer_id = t.customer_id
    GROUP BY 1
),
j AS (
    SELECT s.channel, s.total_spend, CAST(s.n AS BIGINT) AS customers_acquired, s.cac, l.avg_ltv,
           CASE WHEN s.cac > 0 THEN l.avg_ltv / s.cac ELSE CAST(0 AS DOUBLE) END AS ltv_cac_ratio
    FROM spend s LEFT JOIN ltv l ON l.channel IS NOT DISTINCT FROM s.channel
)
SELECT *, CASE WHEN ltv_cac_ratio >= 3 THEN 'Healthy' WHEN ltv_cac_ratio >= 1 THEN 'Warning' ELSE 'Unhealthy' END AS health_status
FROM j
) u ORDER BY ltv_cac_ratio DESC NULLS LAST
