"""Avro files of click records.

Spark's Avro data source is addressed by its class name, which works without
the short ``avro`` alias being registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.schemas import CLICK_AVRO_SCHEMA, CLICK_FIELDS

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
CLICK_COLUMNS = [*CLICK_FIELDS, "record_key", "record_ts", "topic_partition", "record_offset"]


def write_clicks(clicks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write clicks with the click Avro schema (record key and position included)."""
    (clicks.select(*CLICK_COLUMNS).write.mode(mode).format(AVRO_FORMAT)
     .option("avroSchema", CLICK_AVRO_SCHEMA).save(path))


def read_clicks(spark: SparkSession, path: str) -> DataFrame:
    """Read click Avro files with the declared schema."""
    return (spark.read.format(AVRO_FORMAT).option("avroSchema", CLICK_AVRO_SCHEMA)
            .load(path).select(*CLICK_COLUMNS))
