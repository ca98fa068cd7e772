-- price_cart_events: Every distinct cart event with current article details.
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
)
SELECT ev.*, a.name, a.category, a.price, a.description
FROM ev LEFT JOIN cur_article a ON ev.articleID = a.record_key
