"""Streaming changelog tables: current users and the merged article feed.

Each micro-batch adds the last change per key it saw. The current table is the
greatest change per key (by offset for users, by change time for the feed), so a
change older than the one already applied never wins, whatever the arrival
order, and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.feed import change_order, merge_changes, with_validation
from shopstream.operators.tables import latest_by_key
from shopstream.schemas import FEED_FIELDS, USER_FIELDS
from shopstream.session import join_path
from shopstream.sources.topics import stream_table
from shopstream.streaming.common import (SNAPSHOT_EVERY, foreach_batch, keep, kept_folders, read_batches, read_kept, run,
                                         write_batch)


USER_ROWS = ("record_key string, record_offset bigint, topic_partition int, ID string, name string, mail string, "
             "address struct<street: string, houseNr: string, zipCode: string>, phone string, deleted boolean")


def run_user_directory(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, every: str | None = None,
                       name: str | None = "current_users", snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery | None:
    """Upsert user changes (tombstones as deletions) into the table at ``table_dir``, which SQL knows by ``name``.

    The name is a view in the catalog. It follows every batch, and a restart finds or makes it again before new
    changes arrive.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_by_key(batch.select("record_key", "record_offset", "topic_partition", *USER_FIELDS))
        keep(latest.withColumn("deleted", F.col("ID").isNull()), table_dir, batch_id, latest_by_key, snapshot_every)
        if name:
            name_user_table(spark, table_dir, name)

    if name:
        name_user_table(spark, table_dir, name)
    stream = stream_table(spark, source_dir, "user_changes", max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(foreach_batch(handle)), checkpoint, every)


def current_user_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current users held at ``table_dir``."""
    return latest_by_key(read_kept(spark, table_dir, USER_ROWS)).where(~F.col("deleted")).select(*USER_FIELDS)


def name_user_table(spark: SparkSession, table_dir: str, name: str) -> None:
    """Let the catalog view ``name`` show the current users held at ``table_dir``, if there are any changes yet."""
    folders = kept_folders(spark, table_dir)
    if not folders:
        return
    rows = " UNION ALL ".join([f"SELECT record_key, record_offset, topic_partition, deleted, {', '.join(USER_FIELDS)} FROM parquet.`{f}`"
                               for f in folders])
    fields = ", ".join(USER_FIELDS)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT u.* FROM (SELECT max_by(struct({fields}), struct(record_offset, topic_partition)) u, "
              f"max_by(deleted, struct(record_offset, topic_partition)) gone FROM ({rows}) GROUP BY record_key) WHERE NOT gone")


def run_article_feed_merge(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery | None:
    """Validate feed rows, quarantine invalid ones and upsert valid changes per batch."""
    changes_path, quarantine_path = join_path(out_dir, "changes"), join_path(out_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = with_validation(batch).persist()
        write_batch(checked.where(F.col("reason").isNotNull()).select(
            "topic_partition", "record_offset", "articleId", "changeType", "reason")
            .dropDuplicates(["topic_partition", "record_offset"]), quarantine_path, batch_id)
        valid = checked.where(F.col("reason").isNull())
        last = F.max_by(F.struct("changeType", *FEED_FIELDS[1:], "changed_at", "topic_partition", "record_offset"),
                        change_order())
        per_article = valid.groupBy("articleId").agg(last.alias("_c")).select("articleId", "_c.*")
        write_batch(per_article, changes_path, batch_id)
        checked.unpersist()

    stream = stream_table(spark, source_dir, "article_feed", max_files_per_trigger)
    return run(stream.writeStream.foreachBatch(foreach_batch(handle)), checkpoint, every)


def merged_article_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The article table after all applied batches (deleted articles absent)."""
    return merge_changes(read_batches(spark, join_path(out_dir, "changes")).drop("batch_id"))


def feed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, join_path(out_dir, "quarantine")).drop("batch_id").distinct()
