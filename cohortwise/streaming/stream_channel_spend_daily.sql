-- Daily spend and touches per channel over on-time touches.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints)
SELECT touchpoint_date, channel, CAST(count(*) AS BIGINT) AS touches, CAST(sum(cost) AS DECIMAL(28,2)) AS spend
FROM t
WHERE ingested_at <= timezone('UTC', CAST(touchpoint_date AS TIMESTAMP)) + INTERVAL 30 DAY
GROUP BY touchpoint_date, channel
