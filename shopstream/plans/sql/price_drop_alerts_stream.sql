-- price_drop_alerts_stream: Open carts holding an article at the time its price drops.
WITH prices AS (SELECT DISTINCT topic_partition, record_offset, record_ts, record_key, price FROM article_changes),
versions AS (SELECT *, lag(price) OVER (PARTITION BY record_key ORDER BY record_offset) AS old_price FROM prices),
drops AS (SELECT * FROM versions WHERE price < old_price),
ev AS (SELECT DISTINCT topic_partition, record_offset, record_ts, cartID, articleID, changeType FROM cart_events)
SELECT d.topic_partition, d.record_offset, ev.cartID, ev.articleID, d.record_ts AS dropped_at, d.old_price, d.price AS new_price
FROM drops d JOIN ev ON ev.articleID = d.record_key AND ev.record_ts <= d.record_ts
WHERE NOT EXISTS (SELECT 1 FROM order_events o WHERE o.cartID = ev.cartID AND o.record_ts <= d.record_ts)
GROUP BY ALL
HAVING count(*) FILTER (ev.changeType = 'ADDED') > count(*) FILTER (ev.changeType = 'REMOVED')
