-- Collected revenue, payments, refunds and paying accounts per calendar month and tier.
WITH r AS (SELECT DISTINCT * FROM revenue_events)
SELECT CAST(date_trunc('month', r.event_date) AS DATE) AS month, c.plan_tier,
       CAST(sum(r.amount) AS DECIMAL(28,2)) AS revenue,
       CAST(count(*) FILTER (WHERE r.event_type = 'payment') AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE r.event_type = 'refund') AS BIGINT) AS refunds,
       CAST(count(DISTINCT r.customer_id) AS BIGINT) AS paying_accounts
FROM r JOIN customers c ON c.customer_id = r.customer_id
GROUP BY 1, 2
