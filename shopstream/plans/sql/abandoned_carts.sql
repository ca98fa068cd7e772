-- abandoned_carts: Carts never ordered.
WITH ev AS (
  SELECT DISTINCT ON (topic_partition, record_offset) * FROM cart_events
)
SELECT cartID, count(*) AS events, min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM ev WHERE cartID NOT IN (SELECT cartID FROM order_events) GROUP BY cartID
