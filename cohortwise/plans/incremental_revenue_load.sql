-- Revenue table after every run: one row per distinct event_id with its stored values.
SELECT event_id, customer_id, event_date, amount, event_type, ingested_at
FROM (SELECT DISTINCT * FROM revenue_events)
