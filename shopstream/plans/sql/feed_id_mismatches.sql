-- feed_id_mismatches: Feed rows whose id is not the hash of their name.
SELECT DISTINCT ON (topic_partition, record_offset)
  topic_partition, record_offset, articleId, name, substr(sha256(name), 1, 8) AS derived_id, changeType
FROM article_feed WHERE articleId IS DISTINCT FROM substr(sha256(name), 1, 8)
