-- user_data_erasure: Records naming a user whose last changelog record is a tombstone.
WITH gone AS (
  SELECT record_key AS userID FROM user_changes GROUP BY record_key HAVING arg_max(ID IS NULL, record_offset)
),
t AS (SELECT topic_partition, record_offset, try(decode(payload)) AS s FROM click_records),
named AS (
  SELECT 'user_changes' AS table_name, topic_partition, record_offset, record_key AS userID FROM user_changes WHERE ID IS NOT NULL
  UNION SELECT 'order_events', topic_partition, record_offset, userID FROM order_events
  UNION SELECT 'app_clicks', topic_partition, record_offset, userId FROM app_clicks
  UNION SELECT 'click_records', topic_partition, record_offset,
    CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.userId') = 'VARCHAR' THEN json_extract_string(s, '$.userId') END FROM t
)
SELECT table_name, topic_partition, record_offset, userID FROM named SEMI JOIN gone USING (userID)
