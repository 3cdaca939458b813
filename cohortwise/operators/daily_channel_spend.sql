-- Daily spend, touches and accounts reached per channel, every touch counted once.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints)
SELECT touchpoint_date, channel, CAST(count(*) AS BIGINT) AS touches,
       CAST(sum(cost) AS DECIMAL(28,2)) AS spend, CAST(count(DISTINCT customer_id) AS BIGINT) AS accounts
FROM t
GROUP BY touchpoint_date, channel
