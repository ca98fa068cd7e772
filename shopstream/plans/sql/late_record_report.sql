-- late_record_report: Late records per table and partition.
WITH pos AS (
  SELECT 'click_records' AS table_name, topic_partition, record_offset, record_ts FROM click_records
  UNION ALL SELECT 'cart_events' AS table_name, topic_partition, record_offset, record_ts FROM cart_events
  UNION ALL SELECT 'order_events' AS table_name, topic_partition, record_offset, record_ts FROM order_events
  UNION ALL SELECT 'user_changes' AS table_name, topic_partition, record_offset, record_ts FROM user_changes
  UNION ALL SELECT 'article_changes' AS table_name, topic_partition, record_offset, record_ts FROM article_changes
  UNION ALL SELECT 'article_feed' AS table_name, topic_partition, record_offset, record_ts FROM article_feed
),
rec AS (SELECT DISTINCT ON (table_name, topic_partition, record_offset) * FROM pos),
mx AS (
  SELECT *, max(record_ts) OVER (PARTITION BY table_name, topic_partition ORDER BY record_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM rec
),
lt AS (
  SELECT *, CASE WHEN epoch(before) - epoch(record_ts) > 5 THEN epoch(before) - epoch(record_ts) END AS lateness FROM mx
)
SELECT table_name, topic_partition, count(*) AS records, count(lateness) AS late_records,
  CAST(coalesce(max(lateness), 0) AS DOUBLE) AS max_lateness_s
FROM lt GROUP BY 1, 2
