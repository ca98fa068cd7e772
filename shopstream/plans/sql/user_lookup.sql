-- user_lookup: Lookups of every clicking user id.
WITH cur_user AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_offset DESC, topic_partition DESC) AS rn
    FROM user_changes
  ) WHERE rn = 1 AND ID IS NOT NULL
),
t AS (SELECT try(decode(payload)) AS s FROM click_records),
ids AS (
  SELECT DISTINCT json_extract_string(s, '$.userId') AS id FROM t
  WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.userId') = 'VARCHAR'
)
SELECT i.id, u.ID IS NOT NULL AS found, u.name, u.mail, u.address, u.phone
FROM ids i LEFT JOIN cur_user u ON i.id = u.ID
