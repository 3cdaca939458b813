-- Conversion flag recomputed: 1 on each account's latest touch (ties: highest id).
WITH t AS (SELECT DISTINCT touchpoint_id, customer_id, touchpoint_date FROM marketing_touchpoints)
SELECT touchpoint_id, customer_id, touchpoint_date,
       CASE WHEN customer_id IS NOT NULL
             AND row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date DESC, touchpoint_id DESC) = 1
            THEN 1 ELSE 0 END AS is_conversion
FROM t
