"""Erasure of deleted users: the records that name them, and the topics without these.

A user is deleted while the last record of their key in the user changelog is a tombstone. Tombstones name nobody
and stay in the changelog, so that whoever reads it later still learns of the deletion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.clicks import with_payload_user_id
from shopstream.operators.joins import broadcast_if_bounded
from shopstream.operators.tables import latest_by_key
from shopstream.session import ensure_checkpoint_dir, join_path
from shopstream.sources.topics import distinct_records, read_table, table_path

TOPICS = ["user_changes", "order_events", "app_clicks", "click_records"]


def deleted_users(spark: SparkSession, base: str) -> DataFrame:
    """Ids of the users whose last changelog record is a tombstone, as ``_user``.

    They are written once, so that all topics are judged by the same list. A list of checked size is broadcast, and
    then no topic is shuffled; a longer one is joined by user.
    """
    ensure_checkpoint_dir(spark)
    latest = latest_by_key(read_table(spark, base, "user_changes").select("record_key", "record_offset", "topic_partition", "ID"))
    return broadcast_if_bounded(latest.where(F.col("ID").isNull()).select(F.col("record_key").alias("_user")).checkpoint())


def with_named_user(spark: SparkSession, base: str, topic: str) -> DataFrame:
    """All rows of ``topic`` and the user they name as ``_user``, null if nobody.

    A click payload names a user as soon as it is a JSON object with a string userId, whether or not it is a sound click.
    """
    rows = read_table(spark, base, topic)
    if topic == "click_records":
        return with_payload_user_id(rows, out="_user")
    if topic == "user_changes":
        return rows.withColumn("_user", F.when(F.col("ID").isNotNull(), F.col("record_key")))
    return rows.withColumn("_user", F.col("userID" if topic == "order_events" else "userId"))


def _records_to_erase(spark: SparkSession, base: str, deleted: DataFrame) -> DataFrame:
    found = [distinct_records(with_named_user(spark, base, t).select("topic_partition", "record_offset", "_user")
                              .join(deleted, "_user", "left_semi"))
             .select(F.lit(t).alias("table_name"), "topic_partition", "record_offset", F.col("_user").alias("userID")) for t in TOPICS]
    return reduce(DataFrame.unionAll, found)


def user_data_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Every record that names a deleted user, with its topic."""
    return _records_to_erase(spark, base, deleted_users(spark, base))


def write_erased_topics(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write each topic without the records that name deleted users, and the list of these to ``out_dir/erased_records``.

    ``out_dir`` can then take the place of ``base`` for these topics; their other rows are unchanged.
    """
    deleted = deleted_users(spark, base)
    for topic in TOPICS:
        with_named_user(spark, base, topic).join(deleted, "_user", "left_anti").drop("_user").write.parquet(table_path(out_dir, topic))
    _records_to_erase(spark, base, deleted).write.parquet(join_path(out_dir, "erased_records"))
