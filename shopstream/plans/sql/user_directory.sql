-- user_directory: Current users.
WITH cur_user AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_offset DESC, topic_partition DESC) AS rn
    FROM user_changes
  ) WHERE rn = 1 AND ID IS NOT NULL
)
SELECT ID, name, mail, address, phone, record_ts AS updated_at FROM cur_user
