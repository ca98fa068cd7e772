-- user_history: User versions with validity periods.
WITH rec AS (
  SELECT DISTINCT ON (topic_partition, record_offset) * FROM user_changes
),
nx AS (
  SELECT *, lead(record_ts) OVER (PARTITION BY record_key ORDER BY record_offset, topic_partition) AS valid_to FROM rec
)
SELECT ID, name, mail, address, phone, record_ts AS valid_from, valid_to,
  CAST(row_number() OVER (PARTITION BY record_key ORDER BY record_offset, topic_partition) AS INTEGER) AS version,
  valid_to IS NULL AS is_current
FROM nx WHERE ID IS NOT NULL
