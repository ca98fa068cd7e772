-- article_catalog: The current catalog.
WITH cur_article AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_offset DESC, topic_partition DESC) AS rn
    FROM article_changes
  ) WHERE rn = 1 AND articleID IS NOT NULL
)
SELECT articleID, name, category, price, description, record_ts AS updated_at FROM cur_article
