-- redelivery_audit: Repeated rows per table.
WITH pos AS (
  SELECT 'click_records' AS table_name, topic_partition, record_offset, record_ts FROM click_records
  UNION ALL SELECT 'cart_events' AS table_name, topic_partition, record_offset, record_ts FROM cart_events
  UNION ALL SELECT 'order_events' AS table_name, topic_partition, record_offset, record_ts FROM order_events
  UNION ALL SELECT 'user_changes' AS table_name, topic_partition, record_offset, record_ts FROM user_changes
  UNION ALL SELECT 'article_changes' AS table_name, topic_partition, record_offset, record_ts FROM article_changes
  UNION ALL SELECT 'article_feed' AS table_name, topic_partition, record_offset, record_ts FROM article_feed
)
SELECT table_name, count(*) AS rows, count(DISTINCT (topic_partition, record_offset)) AS records,
  count(*) - count(DISTINCT (topic_partition, record_offset)) AS repeated_rows
FROM pos GROUP BY 1
