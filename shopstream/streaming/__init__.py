"""Structured Streaming jobs over the shop topics.

Every job reads its topic as a stream of files (or Kafka, see
``sources.kafka``), checkpoints its progress and state below a folder the
caller names, and writes through ``foreachBatch`` into one folder per
micro-batch (``batch_id=<n>``). A batch that is replayed after a failure
finds the completed folder of its first attempt and writes nothing, so output
is exactly-once without a transactional table format and without deleting
anything; readers fold the batch folders into the current table and drop
exact copies of a record.
"""
