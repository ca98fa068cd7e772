-- sales_facts: What each order bought, with article and address versions in force at the time.
WITH first_order AS (
  SELECT DISTINCT ON (orderID) * FROM order_events ORDER BY orderID, record_ts, topic_partition, record_offset
),
event AS (
  SELECT DISTINCT topic_partition, record_offset, record_ts, cartID, articleID, changeType FROM cart_events
),
sold AS (
  SELECT o.orderID, e.articleID, o.cartID, o.userID, o.record_ts AS ordered_at,
    sum(CASE e.changeType WHEN 'ADDED' THEN 1 ELSE -1 END)::BIGINT AS quantity, max(e.record_ts) AS last_ts
  FROM first_order o JOIN event e ON e.cartID = o.cartID AND e.record_ts <= o.record_ts
  GROUP BY ALL HAVING quantity > 0
),
priced AS (
  SELECT s.*, a.articleID AS version, a.category, a.price FROM sold s JOIN article_changes a ON a.record_key = s.articleID AND a.record_ts <= s.last_ts
  QUALIFY row_number() OVER (PARTITION BY s.orderID, s.articleID ORDER BY a.record_ts DESC, a.record_offset DESC) = 1
),
placed AS (
  SELECT o.orderID, u.address.zipCode AS zipCode FROM first_order o JOIN user_changes u ON u.record_key = o.userID AND u.record_ts <= o.record_ts
  QUALIFY row_number() OVER (PARTITION BY o.orderID ORDER BY u.record_ts DESC, u.record_offset DESC) = 1
)
SELECT p.orderID, p.articleID, p.cartID, p.userID, p.ordered_at, p.quantity, p.category, p.price, p.quantity * p.price AS amount, l.zipCode
FROM priced p LEFT JOIN placed l ON l.orderID = p.orderID WHERE p.version IS NOT NULL
