-- burst_messages: Messages delivered in two or more distinct records.
WITH raw_clicks AS (
  SELECT DISTINCT ON (topic_partition, record_offset) * FROM click_records
),
click_text AS (
  SELECT *, try(decode(payload)) AS s FROM raw_clicks
),
click_obj AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j
  FROM click_text
),
click_typed AS (
  SELECT *,
    json_type(j, '$.status') AS t_status, json_type(j, '$.bytes') AS t_bytes,
    json_extract_string(j, '$.status') AS s_status, json_extract_string(j, '$.bytes') AS s_bytes
  FROM click_obj
),
click_vals AS (
  SELECT *,
    CASE WHEN t_status IS NULL OR t_status = 'NULL' THEN 0
         WHEN t_status IN ('BIGINT', 'UBIGINT') THEN try_cast(s_status AS INTEGER)
         WHEN t_status = 'VARCHAR' AND regexp_full_match(s_status, '-?[0-9]+') THEN try_cast(s_status AS INTEGER)
    END AS v_status,
    CASE WHEN t_bytes IS NULL OR t_bytes = 'NULL' THEN 0
         WHEN t_bytes IN ('BIGINT', 'UBIGINT') THEN try_cast(s_bytes AS INTEGER)
         WHEN t_bytes = 'VARCHAR' AND regexp_full_match(s_bytes, '-?[0-9]+') THEN try_cast(s_bytes AS INTEGER)
    END AS v_bytes,
    j IS NOT NULL
      AND json_type(j, '$.clickId') = 'VARCHAR'
      AND json_type(j, '$.userId') = 'VARCHAR'
      AND json_type(j, '$.ip') = 'VARCHAR'
      AND json_type(j, '$.request') = 'VARCHAR'
      AND coalesce(json_type(j, '$.knownIp'), 'NULL') IN ('NULL', 'BOOLEAN')
      AND coalesce(json_type(j, '$.productId'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(j, '$.referrer'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(j, '$.userAgent'), 'NULL') IN ('NULL', 'VARCHAR') AS shape_ok
  FROM click_typed
),
all_records AS (
  SELECT
    coalesce(shape_ok AND v_status IS NOT NULL AND v_bytes IS NOT NULL, false) AS decoded,
    json_extract_string(j, '$.clickId') AS clickId,
    json_extract_string(j, '$.userId') AS userId,
    json_extract_string(j, '$.ip') AS ip,
    coalesce(CAST(json_extract(j, '$.knownIp') AS BOOLEAN), false) AS knownIp,
    json_extract_string(j, '$.request') AS request,
    v_status AS status,
    v_bytes AS bytes,
    json_extract_string(j, '$.productId') AS productId,
    json_extract_string(j, '$.referrer') AS referrer,
    json_extract_string(j, '$.userAgent') AS userAgent,
    record_key, record_ts, topic_partition, record_offset, payload
  FROM click_vals
),
clicks AS (
  SELECT * EXCLUDE (decoded, payload) FROM all_records WHERE decoded
)
SELECT clickId, userId, count(*) AS copies, min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM clicks GROUP BY clickId, userId HAVING count(*) >= 2
