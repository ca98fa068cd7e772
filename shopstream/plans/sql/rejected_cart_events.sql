-- rejected_cart_events: Cart events of unknown articles.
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
SELECT * FROM ev WHERE articleID NOT IN (SELECT record_key FROM cur_article)
