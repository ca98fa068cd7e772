-- article_feed_merge: The article table after all valid feed changes.
WITH checked AS (
  SELECT *, CAST(CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
  THEN try_strptime(
    CASE WHEN regexp_matches("timestamp", '[+-]\d{2}:\d{2}$') THEN replace("timestamp", 'T', ' ')
         ELSE regexp_replace(replace("timestamp", 'T', ' '), 'Z$', '') || '+00:00' END,
    ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z'])
END AS TIMESTAMPTZ) AS changed_at FROM article_feed
),
valid AS (
  SELECT * FROM checked
  WHERE changeType IN ('CREATED', 'UPDATED', 'DELETED') AND changed_at IS NOT NULL
    AND (changeType = 'DELETED' OR (price >= 0 AND stock >= 0))
),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY articleId ORDER BY changed_at DESC, topic_partition DESC, record_offset DESC) AS rn
    FROM valid
  ) WHERE rn = 1
)
SELECT articleId, name, category, price, stock, description, changed_at FROM last WHERE changeType <> 'DELETED'
