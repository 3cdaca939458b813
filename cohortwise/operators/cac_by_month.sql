-- Acquisition cost per channel and signup month of the touched known accounts.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints)
SELECT t.channel,
       CAST(date_trunc('month', c.signup_date) AS DATE) AS acquisition_month,
       CAST(sum(t.cost) AS DECIMAL(28,2)) AS total_spend,
       CAST(count(DISTINCT t.customer_id) AS BIGINT) AS customers_acquired,
       CAST(sum(t.cost) AS DOUBLE) / count(DISTINCT t.customer_id) AS cac
FROM t JOIN customers c ON c.customer_id = t.customer_id
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2
