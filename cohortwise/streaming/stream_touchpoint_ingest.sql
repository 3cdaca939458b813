-- Clean touch table after the whole stream: one row per touchpoint_id with an account, a channel and a cost.
SELECT DISTINCT * FROM marketing_touchpoints
WHERE customer_id IS NOT NULL AND channel IS NOT NULL AND cost IS NOT NULL
