-- dedupe_orders: One row per orderID from its earliest record.
WITH od AS (
  SELECT DISTINCT ON (topic_partition, record_offset)
    topic_partition, record_offset, record_ts, orderID, userID, cartID
  FROM order_events
)
SELECT orderID, arg_min(userID, (record_ts, topic_partition, record_offset)) AS userID,
  arg_min(cartID, (record_ts, topic_partition, record_offset)) AS cartID, min(record_ts) AS record_ts, count(*) AS copies
FROM od GROUP BY orderID
