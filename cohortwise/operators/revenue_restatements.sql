-- Revenue of each month by the UTC month in which it arrived, and the total known by then.
WITH m AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS revenue_month,
         CAST(date_trunc('month', timezone('UTC', ingested_at)) AS DATE) AS known_month,
         count(*) AS arrived_events, coalesce(sum(amount), 0) AS arrived
  FROM (SELECT DISTINCT * FROM revenue_events) GROUP BY ALL
), k AS (
  SELECT *, (SELECT sum(arrived) FROM m e WHERE e.revenue_month = m.revenue_month AND e.known_month <= m.known_month) AS known,
         (SELECT sum(arrived) FROM m e WHERE e.revenue_month = m.revenue_month) AS total
  FROM m
)
SELECT revenue_month, known_month, arrived_events, CAST(arrived AS DECIMAL(28,2)) AS arrived_amount,
       CAST(known AS DECIMAL(28,2)) AS known_revenue, CAST(known AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS known_share
FROM k
