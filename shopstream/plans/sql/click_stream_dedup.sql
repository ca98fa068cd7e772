-- click_stream_dedup: The raw click topic, one row per record.
SELECT DISTINCT ON (topic_partition, record_offset)
  topic_partition, record_offset, record_ts, record_key, payload
FROM click_records
