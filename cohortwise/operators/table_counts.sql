-- Stored rows of each input table.
SELECT (SELECT count(*) FROM customers) AS customer_count,
       (SELECT count(*) FROM subscriptions) AS subscription_count,
       (SELECT count(*) FROM marketing_touchpoints) AS touchpoint_count,
       (SELECT count(*) FROM revenue_events) AS revenue_count
