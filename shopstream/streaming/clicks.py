"""Click streams: de-duplication, routing, gap sessions and early fraud alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.clicks import with_decoded_click
from shopstream.operators.routing import ADMIN_USER, route_clicks
from shopstream.schemas import CLICK_FIELDS
from shopstream.session import join_path
from shopstream.sources.topics import stream_table
from shopstream.streaming.common import read_batches, run, write_batch

RECORD_COLS = ["topic_partition", "record_offset", "record_ts", "record_key", "payload"]


def new_record_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """The click topic with every record once, however late or out of order its copies arrive.

    The stream's state remembers the id of every record; keep it in RocksDB for large topics
    (``session.LARGE_SCALE_CONF`` does).
    """
    stream = stream_table(spark, source_dir, "click_records", max_files_per_trigger).select(*RECORD_COLS)
    return stream.dropDuplicates(["topic_partition", "record_offset"])


def run_click_dedup(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None,
                    every: str | None = None) -> StreamingQuery | None:
    """Deliver every click record once to ``out_dir/records``, also across restarts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, join_path(out_dir, "records"), batch_id)

    records = new_record_stream(spark, source_dir, max_files_per_trigger)
    return run(records.writeStream.foreachBatch(handle), checkpoint, every)


def read_click_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, join_path(out_dir, "records")).select(*RECORD_COLS).distinct()


def run_click_routing(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      admin_user: str = ADMIN_USER, max_files_per_trigger: int | None = None,
                    every: str | None = None) -> StreamingQuery | None:
    """Route clicks into ``clicks/route=filtered|erroneous`` and ``dead_letter`` per batch.

    Re-read records are dropped as in ``run_click_dedup``; a restart replays an
    unfinished batch into the same folders, so nothing is lost or doubled.
    Per-route counts are reported as observed metrics of each micro-batch.
    """
    clicks_path = join_path(out_dir, "clicks")
    dead_path = join_path(out_dir, "dead_letter")

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = route_clicks(batch, admin_user).persist()
        good = routed.where(F.col("route") != "dead_letter").select(
            "route", *CLICK_FIELDS, "record_key", "record_ts", "topic_partition", "record_offset")
        write_batch(good, clicks_path, batch_id, ["route"])
        write_batch(routed.where(F.col("route") == "dead_letter").select(
            "record_key", "payload", "topic_partition", "record_offset", "record_ts", "reason"), dead_path, batch_id)
        routed.unpersist()

    records = new_record_stream(spark, source_dir, max_files_per_trigger)
    counted = records.observe("click_records_in", F.count(F.lit(1)).alias("rows"))
    return run(counted.writeStream.foreachBatch(handle), checkpoint, every)


def read_click_routing(spark: SparkSession, out_dir: str) -> DataFrame:
    """The three routed outputs as one table with a ``route`` column."""
    good = read_batches(spark, join_path(out_dir, "clicks")).drop("batch_id")
    dead = read_batches(spark, join_path(out_dir, "dead_letter")).drop("batch_id")
    dead_rows = dead.select(F.lit("dead_letter").alias("route"),
                            *[F.lit(None).cast(good.schema[c].dataType).alias(c) for c in CLICK_FIELDS],
                            "record_key", "record_ts", "topic_partition", "record_offset")
    return good.select("route", *CLICK_FIELDS, "record_key", "record_ts", "topic_partition",
                       "record_offset").unionByName(dead_rows).distinct()


def decoded_click_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(spark, source_dir, "click_records", max_files_per_trigger)
    return with_decoded_click(stream).where("decoded").select(*CLICK_FIELDS, "record_ts", "topic_partition",
                                                              "record_offset")


def run_sessions_no_grace(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          gap_seconds: int = 30, max_files_per_trigger: int | None = None,
                    every: str | None = None) -> StreamingQuery | None:
    """Clicks per user session, emitted once a session closes; late clicks are dropped.

    The watermark trails the greatest click time by zero seconds, so a click
    older than that is late and ignored, and a session is final as soon as
    the watermark passes its last click plus the gap. Copies of a record
    within the watermark are removed before counting.
    """
    clicks = (decoded_click_stream(spark, source_dir, max_files_per_trigger)
              .withWatermark("record_ts", "0 seconds")
              .dropDuplicatesWithinWatermark(["topic_partition", "record_offset"]))
    sessions = (clicks.groupBy("userId", F.session_window("record_ts", f"{gap_seconds} seconds").alias("w"))
                .agg(F.count(F.lit(1)).alias("clicks"), F.max("record_ts").alias("session_end"))
                .select("userId", F.col("w.start").alias("session_start"), "session_end", "clicks"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return run(sessions.writeStream.outputMode("append").foreachBatch(handle), checkpoint, every)


def read_sessions_no_grace(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir).drop("batch_id").distinct()
