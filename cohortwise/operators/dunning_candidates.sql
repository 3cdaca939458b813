-- Billed accounts whose list-price charges of the last 60 days have no payment within 3 days of the charge.
WITH acct AS (
    SELECT c.customer_id, c.plan_tier, c.signup_date, p.monthly_price,
           least(coalesce(CASE WHEN c.is_churned = 1 THEN c.churn_date END, DATE '2024-06-30'), DATE '2024-06-30') AS end_date
    FROM customers c JOIN plan_prices p ON p.plan_tier = c.plan_tier
),
charges AS (
    SELECT customer_id, plan_tier, monthly_price, CAST(signup_date + CAST(30 * (k - 1) AS INTEGER) AS DATE) AS charge_date
    FROM acct CROSS JOIN range(1, 1000) r(k)
    WHERE signup_date + CAST(30 * (k - 1) AS INTEGER) < end_date
),
pay AS (SELECT DISTINCT event_id, customer_id, event_date FROM revenue_events WHERE event_type = 'payment' AND event_date <= DATE '2024-06-30'),
missed AS (
    SELECT ch.* FROM charges ch
    WHERE ch.charge_date >= DATE '2024-06-30' - INTERVAL 60 DAY
      AND ch.charge_date <= DATE '2024-06-30' - INTERVAL 3 DAY
      AND NOT EXISTS (
          SELECT 1 FROM pay
          WHERE pay.customer_id = ch.customer_id
            AND pay.event_date >= ch.charge_date AND pay.event_date <= ch.charge_date + INTERVAL 3 DAY)
)
SELECT m.customer_id, m.plan_tier, CAST(count(*) AS BIGINT) AS missed_charges,
       CAST(sum(m.monthly_price) AS DECIMAL(28,2)) AS missed_amount,
       (SELECT max(event_date) FROM pay WHERE pay.customer_id = m.customer_id) AS last_payment_date
FROM missed m
GROUP BY m.customer_id, m.plan_tier
