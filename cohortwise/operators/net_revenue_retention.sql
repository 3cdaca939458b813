-- Net and gross MRR retention per signup cohort and tier at ages 0..18, from every account's level at each month end.
WITH s AS (SELECT DISTINCT * FROM subscriptions WHERE mrr_amount IS NOT NULL),
acct AS (SELECT customer_id, plan_tier, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM customers),
ages AS (SELECT CAST(range AS INTEGER) AS a FROM range(0, 19)),
grid AS (
    SELECT acct.customer_id, acct.plan_tier, acct.cohort_month, ages.a,
           last_day(CAST(acct.cohort_month + to_months(ages.a) AS DATE)) AS month_end
    FROM acct CROSS JOIN ages
),
lvl AS (
    SELECT g.customer_id, g.plan_tier, g.cohort_month, g.a,
           coalesce((SELECT s.mrr_amount FROM s WHERE s.customer_id = g.customer_id AND s.event_date <= g.month_end
                     ORDER BY s.event_date DESC, s.subscription_id DESC LIMIT 1), 0) AS m
    FROM grid g
),
with0 AS (
    SELECT l.*, z.m AS m0 FROM lvl l JOIN lvl z ON z.customer_id = l.customer_id AND z.a = 0
),
agg AS (
    SELECT cohort_month, a AS months_since_signup, plan_tier, CAST(count(*) AS BIGINT) AS cohort_size,
           CAST(sum(m0) AS DECIMAL(28,2)) AS starting_mrr,
           CAST(sum(m) AS DECIMAL(28,2)) AS mrr,
           CAST(sum(least(m, m0)) AS DECIMAL(28,2)) AS retained_mrr
    FROM with0 GROUP BY cohort_month, a, plan_tier
)
SELECT *,
       CASE WHEN starting_mrr > 0 THEN CAST(mrr AS DOUBLE) * 100.0 / CAST(starting_mrr AS DOUBLE) END AS nrr_pct,
       CASE WHEN starting_mrr > 0 THEN CAST(retained_mrr AS DOUBLE) * 100.0 / CAST(starting_mrr AS DOUBLE) END AS grr_pct
FROM agg
