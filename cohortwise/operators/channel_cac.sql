-- All-time acquisition cost per channel over every touch, known account or not.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints)
SELECT channel,
       CAST(sum(cost) AS DECIMAL(28,2)) AS total_spend,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers_acquired,
       CASE WHEN count(DISTINCT customer_id) > 0 THEN CAST(sum(cost) AS DOUBLE) / count(DISTINCT customer_id)
            ELSE CAST(0 AS DOUBLE) END AS cac
FROM t
GROUP BY channel
