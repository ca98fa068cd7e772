-- article_price_change_impact: Cart additions in the 24 whole hours before and from each price change.
WITH rec AS (
  SELECT DISTINCT ON (topic_partition, record_offset) * FROM article_changes
),
live AS (SELECT * FROM rec WHERE articleID IS NOT NULL),
prev AS (
  SELECT *, lag(price) OVER w AS prev_price, row_number() OVER w AS rn
  FROM live WINDOW w AS (PARTITION BY record_key ORDER BY record_offset, topic_partition)
),
moves AS (
  SELECT articleID, topic_partition, record_offset, record_ts AS changed_at, prev_price AS old_price,
         price AS new_price, to_timestamp(floor(epoch(record_ts) / 3600) * 3600) AS h
  FROM prev WHERE rn > 1 AND price IS DISTINCT FROM prev_price
),
ev AS (SELECT DISTINCT ON (topic_partition, record_offset) * FROM cart_events),
adds AS (
  SELECT articleID, to_timestamp(floor(epoch(record_ts) / 3600) * 3600) AS h, count(*) AS n
  FROM ev WHERE changeType = 'ADDED' GROUP BY 1, 2
)
SELECT m.articleID, m.topic_partition, m.record_offset, m.changed_at, m.old_price, m.new_price,
  CAST(coalesce(sum(a.n) FILTER (WHERE a.h < m.h AND a.h >= m.h - INTERVAL 24 HOUR), 0) AS BIGINT) AS adds_before,
  CAST(coalesce(sum(a.n) FILTER (WHERE a.h >= m.h AND a.h < m.h + INTERVAL 24 HOUR), 0) AS BIGINT) AS adds_after
FROM moves m LEFT JOIN adds a ON a.articleID = m.articleID
GROUP BY ALL
