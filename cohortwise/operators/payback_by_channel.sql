-- Months of average monthly revenue needed to repay each channel's acquisition cost.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints),
r AS (SELECT DISTINCT * FROM revenue_events),
a AS (SELECT customer_id, sum(amount) AS total_revenue FROM r GROUP BY customer_id),
acct AS (
    SELECT c.customer_id, a.total_revenue,
           12 * (year(coalesce(c.churn_date, DATE '2024-06-30')) - year(c.signup_date))
             + month(coalesce(c.churn_date, DATE '2024-06-30')) - month(c.signup_date) AS m
    FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id
),
kt AS (SELECT t.* FROM t JOIN customers c ON c.customer_id = t.customer_id),
spend AS (
    SELECT channel, CAST(sum(cost) AS DECIMAL(28,2)) AS total_spend, count(DISTINCT customer_id) AS accounts,
           CAST(sum(cost) AS DOUBLE) / count(DISTINCT customer_id) AS cac
    FROM kt GROUP BY channel
),
mv AS (
    SELECT d.channel,
           avg(CASE WHEN acct.m > 0 AND acct.total_revenue IS NOT NULL THEN CAST(acct.total_revenue AS DOUBLE) / acct.m END) AS avg_monthly_value
    FROM (SELECT DISTINCT channel, customer_id FROM kt) d JOIN acct ON acct.customer_id = d.customer_id
    GROUP BY d.channel
)
SELECT s.channel, s.total_spend, CAST(s.accounts AS BIGINT) AS accounts, s.cac, mv.avg_monthly_value,
       CASE WHEN mv.avg_monthly_value > 0 THEN s.cac / mv.avg_monthly_value END AS payback_months
FROM spend s JOIN mv ON mv.channel IS NOT DISTINCT FROM s.channel
