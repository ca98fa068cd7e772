"""Kafka topics in the layout of the topic tables.

Needs the ``spark-sql-kafka`` package on the classpath (for example
``--packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>``).
A topic read this way has the columns every job here expects, so batch and
streaming jobs can run on live topics instead of Parquet folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_topic_table(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("offset").alias("record_offset"), F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("record_ts"), F.col("key").cast("string").alias("record_key"),
        F.col("value").alias("payload"))


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The whole topic from its earliest offset, as a batch."""
    raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
    return _as_topic_table(raw)


def stream_topic(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from its earliest offset (then from the checkpoint)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _as_topic_table(reader.load())


def write_records(records: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key``/``value``(/``headers``) rows, such as the keyed click records."""
    cols = [c for c in ("key", "value", "headers") if c in records.columns]
    (records.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).option("includeHeaders", "true" if "headers" in cols else "false").save())
