-- Per-account touch count and first and last touch over the whole table.
WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints WHERE customer_id IS NOT NULL),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date, touchpoint_id) AS rf,
           row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date DESC, touchpoint_id DESC) AS rl,
           count(*) OVER (PARTITION BY customer_id) AS n
    FROM t
)
SELECT f.customer_id, CAST(f.n AS BIGINT) AS touches,
       f.touchpoint_id AS first_touchpoint_id, f.channel AS first_channel, f.touchpoint_date AS first_touch_date,
       l.touchpoint_id AS last_touchpoint_id, l.channel AS last_channel, l.touchpoint_date AS last_touch_date
FROM ranked f JOIN ranked l ON l.customer_id = f.customer_id AND l.rl = 1
WHERE f.rf = 1
