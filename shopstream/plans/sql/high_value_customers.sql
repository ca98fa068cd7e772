-- high_value_customers: Sessions whose orders total more than 20.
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
  SELECT o.*, p.articleID, p.changeType, p.price, p.category, p.name, p.description,
         p.record_ts AS ets, p.record_offset AS eoff, p.topic_partition AS etp
  FROM od o JOIN priced p ON p.cartID = o.cartID AND p.record_ts <= o.record_ts
),
per_art AS (
  SELECT topic_partition, record_offset, record_ts, orderID, userID, cartID, articleID,
         sum(CASE changeType WHEN 'ADDED' THEN 1 WHEN 'REMOVED' THEN -1 ELSE 0 END) AS net,
         max(price) AS price, max(category) AS category
  FROM st GROUP BY ALL
),
reduced AS (
  SELECT topic_partition, record_offset, record_ts, orderID, userID, cartID,
         sum(CAST(price AS DECIMAL(38, 6)) * net) AS state_total,
         arg_min(articleID, (-price, articleID)) FILTER (WHERE net > 0 AND price > 0) AS best_article,
         max(price) FILTER (WHERE net > 0 AND price > 0) AS best_price
  FROM per_art GROUP BY ALL
),
summ AS (
  SELECT *, CASE WHEN best_article IS NOT NULL THEN state_total ELSE CAST(0 AS DECIMAL(38, 6)) END AS order_total
  FROM reduced
),
s_flag AS (
  SELECT *, CASE WHEN lag(record_ts) OVER w IS NULL OR record_ts - lag(record_ts) OVER w > INTERVAL 30 SECOND THEN 1 ELSE 0 END AS nw
  FROM summ WINDOW w AS (PARTITION BY userID ORDER BY record_ts)
),
s_num AS (
  SELECT *, sum(nw) OVER (PARTITION BY userID ORDER BY record_ts, nw DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s_flag
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userID, sid ORDER BY best_price DESC NULLS LAST, record_ts, orderID) AS r
  FROM s_num
),
sess AS (
  SELECT userID, sid, min(record_ts) AS session_start, max(record_ts) AS session_end, count(*) AS orders,
         sum(order_total) AS total,
         max(CASE WHEN r = 1 AND best_article IS NOT NULL THEN {'articleID': best_article, 'price': best_price} END) AS item
  FROM ranked GROUP BY userID, sid
)
SELECT userID, CAST(total AS DOUBLE) AS orderTotal,
  coalesce(item, {'articleID': '', 'price': 0.0}) AS mostExpensiveCartItem, session_start, session_end
FROM sess WHERE total > 20
