-- price_cart_events_asof: Cart events with the article version in force at event time.
WITH ev AS (
  SELECT DISTINCT ON (topic_partition, record_offset)
    topic_partition, record_offset, record_ts, record_key AS cartID, articleID, changeType
  FROM cart_events
),
ver AS (SELECT DISTINCT ON (topic_partition, record_offset) * FROM article_changes)
SELECT ev.*,
  (SELECT v.name FROM ver v WHERE v.record_key = ev.articleID AND v.record_ts <= ev.record_ts ORDER BY v.record_ts DESC, v.record_offset DESC LIMIT 1) AS name,
  (SELECT v.category FROM ver v WHERE v.record_key = ev.articleID AND v.record_ts <= ev.record_ts ORDER BY v.record_ts DESC, v.record_offset DESC LIMIT 1) AS category,
  (SELECT v.price FROM ver v WHERE v.record_key = ev.articleID AND v.record_ts <= ev.record_ts ORDER BY v.record_ts DESC, v.record_offset DESC LIMIT 1) AS price,
  (SELECT v.description FROM ver v WHERE v.record_key = ev.articleID AND v.record_ts <= ev.record_ts ORDER BY v.record_ts DESC, v.record_offset DESC LIMIT 1) AS description
FROM ev
