-- Each user's distinct kept views, numbered in time order.
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY event_time, product_id) - 1 AS pos,
       event_time,
       product_id,
       count(*) OVER (PARTITION BY user_id) AS n_steps
FROM (SELECT DISTINCT user_id, event_time, product_id FROM $kept_views WHERE event_time IS NOT NULL)
