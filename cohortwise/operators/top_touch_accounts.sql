-- The twenty accounts with the most distinct touches and their share of all account touches.
WITH t AS (SELECT DISTINCT touchpoint_id, customer_id FROM marketing_touchpoints WHERE customer_id IS NOT NULL),
per AS (SELECT customer_id, count(*) AS touches FROM t GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY touches DESC, customer_id) AS INTEGER) AS touch_rank,
       customer_id, CAST(touches AS BIGINT) AS touches,
       CAST(touches AS DOUBLE) / (SELECT count(*) FROM t) AS share
FROM per
ORDER BY touch_rank
LIMIT 20
