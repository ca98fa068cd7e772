-- article_cart_activity: Additions, removals and carts per article.
WITH ev AS (
  SELECT DISTINCT ON (topic_partition, record_offset) * FROM cart_events
)
SELECT articleID, count(*) FILTER (WHERE changeType = 'ADDED') AS adds,
  count(*) FILTER (WHERE changeType = 'REMOVED') AS removes, count(DISTINCT cartID) AS carts
FROM ev GROUP BY articleID
