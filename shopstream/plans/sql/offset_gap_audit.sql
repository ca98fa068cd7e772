-- offset_gap_audit: Offset ranges and gaps per table and partition.
WITH pos AS (
  SELECT 'click_records' AS table_name, topic_partition, record_offset, record_ts FROM click_records
  UNION ALL SELECT 'cart_events' AS table_name, topic_partition, record_offset, record_ts FROM cart_events
  UNION ALL SELECT 'order_events' AS table_name, topic_partition, record_offset, record_ts FROM order_events
  UNION ALL SELECT 'user_changes' AS table_name, topic_partition, record_offset, record_ts FROM user_changes
  UNION ALL SELECT 'article_changes' AS table_name, topic_partition, record_offset, record_ts FROM article_changes
  UNION ALL SELECT 'article_feed' AS table_name, topic_partition, record_offset, record_ts FROM article_feed
)
SELECT table_name, topic_partition, min(record_offset) AS min_offset, max(record_offset) AS max_offset,
  count(DISTINCT record_offset) AS records,
  max(record_offset) - min(record_offset) + 1 - count(DISTINCT record_offset) AS missing
FROM pos GROUP BY 1, 2
