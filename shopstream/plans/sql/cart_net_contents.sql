-- cart_net_contents: Per cart and article contents.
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
SELECT cartID, articleID, count(*) FILTER (WHERE changeType = 'ADDED') AS added,
  count(*) FILTER (WHERE changeType = 'REMOVED') AS removed,
  count(*) FILTER (WHERE changeType = 'ADDED') - count(*) FILTER (WHERE changeType = 'REMOVED') AS net,
  max(price) AS price
FROM priced GROUP BY cartID, articleID
