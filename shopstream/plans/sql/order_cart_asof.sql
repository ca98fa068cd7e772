-- order_cart_asof: Orders with their cart total and log at order time.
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
),
od AS (
  SELECT DISTINCT ON (topic_partition, record_offset)
    topic_partition, record_offset, record_ts, orderID, userID, cartID
  FROM order_events
),
st AS (
  SELECT o.*, p.articleID, p.changeType, p.name, p.category, p.price, p.description,
         p.record_ts AS ets, p.record_offset AS eoff, p.topic_partition AS etp
  FROM od o LEFT JOIN priced p ON p.cartID = o.cartID AND p.record_ts <= o.record_ts
)
SELECT topic_partition, record_offset, record_ts, orderID, userID, cartID,
  CAST(sum(CASE changeType WHEN 'ADDED' THEN CAST(price AS DECIMAL(38, 6)) WHEN 'REMOVED' THEN -CAST(price AS DECIMAL(38, 6)) END) AS DOUBLE) AS orderTotal,
  CASE WHEN count(articleID) > 0 THEN list({'cartID': cartID, 'articleID': articleID, 'changeType': changeType, 'name': name, 'category': category, 'price': price, 'description': description} ORDER BY ets, eoff, etp) FILTER (WHERE articleID IS NOT NULL) END AS CartItems
FROM st GROUP BY ALL
