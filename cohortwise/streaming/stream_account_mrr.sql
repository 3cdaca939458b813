-- Per-account current MRR row (latest date, then highest id) over the whole table.
WITH s AS (SELECT DISTINCT * FROM subscriptions WHERE mrr_amount IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_date DESC, subscription_id DESC) AS rn,
           count(*) OVER (PARTITION BY customer_id) AS n
    FROM s
)
SELECT customer_id, mrr_amount AS current_mrr, event_date AS mrr_event_date, event_type AS mrr_event_type,
       CAST(n AS BIGINT) AS changes
FROM ranked WHERE rn = 1
