"""Audits of the topic tables: lateness, offset gaps and re-delivered records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.timebuckets import seconds_between
from shopstream.operators.prefix import bucketed_running
from shopstream.schemas import TOPIC_TABLES
from shopstream.sources.topics import read_table

LATE_AFTER_SECONDS = 5
OFFSET_BUCKET = 1 << 16


def record_positions(spark: SparkSession, base: str, tables: list[str] | None = None) -> DataFrame:
    """``table_name, topic_partition, record_offset, record_ts`` of every row of the topic tables."""
    parts = [read_table(spark, base, t).select(F.lit(t).alias("table_name"), "topic_partition",
                                               "record_offset", "record_ts")
             for t in (tables or TOPIC_TABLES)]
    return reduce(DataFrame.unionByName, parts)


def late_record_report(spark: SparkSession, base: str, late_after_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Per table and partition: records, late records and the largest lateness in seconds.

    A record is late when its time is more than ``late_after_seconds`` before
    the greatest time among records with lower offsets in its partition. A
    topic has few partitions, so the running maximum is split by offset range
    to keep many tasks busy on a large partition.
    """
    recs = record_positions(spark, base).dropDuplicates(["table_name", "topic_partition", "record_offset"])
    running = bucketed_running(recs, ["table_name", "topic_partition"],
                               F.floor(F.col("record_offset") / OFFSET_BUCKET), ["record_offset"],
                               {"_max_before": F.col("record_ts")}, how="max", inclusive=False)
    lateness = seconds_between(F.col("_max_before"), F.col("record_ts"))
    flagged = running.withColumn("_late", F.when(lateness > late_after_seconds, lateness))
    return flagged.groupBy("table_name", "topic_partition").agg(
        F.count(F.lit(1)).alias("records"), F.count("_late").alias("late_records"),
        F.coalesce(F.max("_late"), F.lit(0.0)).cast("double").alias("max_lateness_s"))


def offset_gap_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per table and partition: offset range, distinct offsets and the number missing."""
    recs = record_positions(spark, base)
    per_offset = recs.select("table_name", "topic_partition", "record_offset").distinct()
    agg = per_offset.groupBy("table_name", "topic_partition").agg(
        F.min("record_offset").alias("min_offset"), F.max("record_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"))
    return agg.withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))


def redelivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per table: all rows, distinct records and rows repeating an already-read record."""
    recs = record_positions(spark, base)
    per_record = recs.groupBy("table_name", "topic_partition", "record_offset").agg(F.count(F.lit(1)).alias("n"))
    agg = per_record.groupBy("table_name").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("records"))
    return agg.select("table_name", "rows", "records", (F.col("rows") - F.col("records")).alias("repeated_rows"))
