-- Steps of each account's journey in order, from '(start)' over its touches to '(signup)'.
WITH t AS (
  SELECT customer_id, signup_date, touchpoint_date AS d, channel, row_number() OVER w AS n,
         lag(channel) OVER w AS before, lag(touchpoint_date) OVER w AS before_date, lead(touchpoint_id) OVER w IS NULL AS closes
  FROM (SELECT DISTINCT * FROM marketing_touchpoints) JOIN customers USING (customer_id)
  WHERE touchpoint_date <= signup_date WINDOW w AS (PARTITION BY customer_id ORDER BY touchpoint_date, touchpoint_id)
), moves AS (
  SELECT customer_id, CASE WHEN n = 1 THEN '(start)' ELSE before END AS from_channel, channel AS to_channel, d - before_date AS days FROM t
  UNION ALL SELECT customer_id, channel, '(signup)', signup_date - d FROM t WHERE closes
)
SELECT from_channel, to_channel, count(*) AS moves, count(DISTINCT customer_id) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS move_share, avg(days) AS avg_days
FROM moves GROUP BY from_channel, to_channel
