-- cart_total_changelog: Running cart totals after each priced event.
WITH cur_article AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_offset DESC, topic_partition DESC) AS rn
    FROM article_changes
  ) WHERE rn = 1 AND articleID IS NOT NULL
),
ev AS (
  SELECT DISTINCT ON (topic_partition, record_offset)
    topic_partition, record_offset, record_ts, record_key AS cartID, articleID, changeType
  FROM cart_events
),
priced AS (
  SELECT ev.*, a.name, a.category, a.price, a.description
  FROM ev JOIN cur_article a ON ev.articleID = a.record_key
)
SELECT cartID, topic_partition, record_offset, record_ts, articleID, changeType, price,
  CAST(sum(CASE changeType WHEN 'ADDED' THEN CAST(price AS DECIMAL(38, 6)) WHEN 'REMOVED' THEN -CAST(price AS DECIMAL(38, 6)) ELSE 0 END)
       OVER (PARTITION BY cartID ORDER BY record_offset, topic_partition ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS running_total,
  count(*) OVER (PARTITION BY cartID ORDER BY record_offset, topic_partition ROWS UNBOUNDED PRECEDING) AS events_so_far
FROM priced
