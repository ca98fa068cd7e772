"""Topic tables: one Parquet dataset per topic with Kafka record metadata.

A record is identified by ``(topic_partition, record_offset)``; a row repeating
that pair is the same record read twice and equal in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.schemas import RECORD_ID
from shopstream.session import join_path


def table_path(base_dir: str, name: str) -> str:
    return join_path(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record of ``df``, which must keep the record id columns.

    Copies of a record are equal in every column, so filters and projections
    can run before this step (callers do so to shrink the shuffle), and a
    distinct over the whole row removes exactly the copies. Spark plans it as
    a hash aggregate with a map-side partial step, so copies in the same input
    split go before the exchange; the exchange spreads evenly because no
    record has more than a handful of copies.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    return df.distinct()


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic table as a stream of files.

    ``<name>.parquet`` may be a file or a folder of part files; later appended segments are named
    ``<name>-*.parquet``. Files are picked up in the order in which they appeared.
    """
    path = join_path(base_dir, f"{name}*.parquet")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
