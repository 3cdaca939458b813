-- Refunds against collected payments per month and tier, and accounts with a second refund by then.
WITH r AS (
    SELECT DISTINCT e.*, c.plan_tier, CAST(date_trunc('month', e.event_date) AS DATE) AS month
    FROM revenue_events e JOIN customers c ON c.customer_id = e.customer_id
    WHERE e.event_type IN ('payment', 'refund')
),
again AS (
    SELECT a.month, a.plan_tier, count(DISTINCT a.customer_id) AS n FROM r a
    WHERE a.event_type = 'refund' AND
          (SELECT count(*) FROM r b WHERE b.customer_id = a.customer_id AND b.event_type = 'refund' AND b.month <= a.month) >= 2
    GROUP BY ALL
),
m AS (
    SELECT month, plan_tier,
           CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'payment'), 0) AS DECIMAL(28,2)) AS collected_revenue,
           CAST(coalesce(-sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS DECIMAL(28,2)) AS refunded_amount,
           count(*) FILTER (WHERE event_type = 'refund') AS refunds
    FROM r GROUP BY ALL
)
SELECT m.*, CASE WHEN collected_revenue > 0 THEN CAST(refunded_amount AS DOUBLE) / CAST(collected_revenue AS DOUBLE) END AS refund_rate,
       coalesce(again.n, 0) AS repeat_refund_accounts
FROM m LEFT JOIN again ON again.month = m.month AND again.plan_tier IS NOT DISTINCT FROM m.plan_tier
