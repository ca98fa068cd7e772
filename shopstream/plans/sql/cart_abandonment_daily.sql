-- cart_abandonment_daily: Carts started, ordered and abandoned per UTC day of their first event.
WITH ev AS (
  SELECT DISTINCT ON (topic_partition, record_offset) * FROM cart_events
),
starts AS (SELECT cartID, min(record_ts) AS first_ts FROM ev GROUP BY cartID),
ordered AS (SELECT DISTINCT cartID FROM order_events)
SELECT CAST(timezone('UTC', first_ts) AS DATE) AS day, count(*) AS carts, count(o.cartID) AS ordered_carts,
  1.0 - count(o.cartID) / count(*) AS abandoned_share
FROM starts s LEFT JOIN ordered o USING (cartID) GROUP BY 1
