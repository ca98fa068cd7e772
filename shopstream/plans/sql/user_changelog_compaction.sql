-- user_changelog_compaction: Last record per key within 24 hours of the newest record.
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_offset DESC, topic_partition DESC) AS rn
    FROM user_changes
  ) WHERE rn = 1
)
SELECT record_offset, topic_partition, record_ts, record_key, ID, name, mail, address, phone
FROM last WHERE record_ts >= (SELECT max(record_ts) FROM user_changes) - INTERVAL 24 HOUR
