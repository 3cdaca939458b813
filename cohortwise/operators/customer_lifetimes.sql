-- Signup cohort month and calendar months active of every account.
SELECT customer_id, plan_tier, signup_date, churn_date,
       CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
       CAST(12 * (year(coalesce(churn_date, DATE '2024-06-30')) - year(signup_date))
            + month(coalesce(churn_date, DATE '2024-06-30')) - month(signup_date) AS INTEGER) AS months_active
FROM customers
