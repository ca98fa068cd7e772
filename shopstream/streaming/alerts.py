"""Early click-fraud alerts from open sessions, with no grace for late clicks.

Spark's ``session_window`` emits a session only once it closes. Alerts must come while it is still open. Each
micro-batch therefore folds its clicks into sessions, by 30-second buckets first, as the batch query does, and
joins them to the user's stored open ones (a click can bridge two of them). A session that reached the threshold
and grew in this batch raises an alert. Clicks older than the newest one of earlier batches are late and ignored.

A user's sessions are rows, never gathered in one place, so a burst costs a row per 30 seconds and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.timebuckets import MICROS_PER_SECOND
from shopstream.operators.routing import ADMIN_USER
from shopstream.operators.sessions import gap_sessions, merge_sessions
from shopstream.operators.tables import current_rows
from shopstream.schemas import USER_FIELDS
from shopstream.session import join_path
from shopstream.sources.topics import read_table
from shopstream.streaming.clicks import decoded_click_stream
from shopstream.streaming.common import SNAPSHOT_EVERY, foreach_batch, keep, read_batches, read_kept, run, write_batch

SESSION_ROWS = "userId string, session_start timestamp, session_end timestamp, rows bigint, batch bigint"


def latest_sessions(rows: DataFrame) -> DataFrame:
    """The sessions that the last batch with clicks of a user left; they replace the user's earlier ones."""
    last = F.max("batch").over(Window.partitionBy("userId"))
    return rows.withColumn("_last", last).where(F.col("batch") == F.col("_last")).drop("_last")


def run_fraud_alerts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                     gap_seconds: float = 30, min_clicks: int = 100, admin_user: str = ADMIN_USER,
                     max_files_per_trigger: int | None = None, every: str | None = None,
                     snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery | None:
    """Raise alerts for sessions reaching ``min_clicks`` while they are open.

    Each batch of alerts is joined to the current user table, re-read per batch so contact details follow the
    changelog; unknown users are dropped. The alerts are few, so AQE broadcasts them rather than the user table.
    """
    clicks = (decoded_click_stream(spark, source_dir, max_files_per_trigger)
              .where(F.col("userId") != F.lit(admin_user))
              .withWatermark("record_ts", "0 seconds")
              .dropDuplicatesWithinWatermark(["topic_partition", "record_offset"])
              .select("userId", "record_ts"))
    sessions_path = join_path(out_dir, "sessions")

    def open_only(rows: DataFrame) -> DataFrame:
        dated = latest_sessions(rows).withColumn("_all", F.lit(0))
        ends = dated.groupBy("_all").agg(F.max("session_end").alias("_newest"))
        return dated.join(F.broadcast(ends), "_all").where(
            F.unix_micros("_newest") - F.unix_micros("session_end") <= int(gap_seconds * MICROS_PER_SECOND)).drop("_all", "_newest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = gap_sessions(batch, ["userId"], "record_ts", gap_seconds).withColumn("grown", F.lit(True))
        stored = latest_sessions(read_kept(session, sessions_path, SESSION_ROWS, batch_id)).join(
            new.select("userId").distinct(), "userId", "left_semi").withColumn("grown", F.lit(False)).drop("batch")
        merged = merge_sessions(new.unionByName(stored), ["userId"], gap_seconds,
                                {"rows": F.sum("rows"), "grown": F.max("grown")}).persist()
        keep(merged.drop("grown").withColumn("batch", F.lit(batch_id).cast("bigint")), sessions_path, batch_id, open_only, snapshot_every)
        users = current_rows(read_table(session, source_dir, "user_changes"), "ID").select(*USER_FIELDS)
        alerts = merged.where(F.col("grown") & (F.col("rows") >= min_clicks))
        write_batch(alerts.join(users, alerts["userId"] == users["ID"]).select(
            F.col("ID").alias("userID"), "name", "mail", "address", "phone",
            F.col("rows").cast("double").alias("clickCount"), "session_start", "session_end"), join_path(out_dir, "alerts"), batch_id)
        merged.unpersist()

    return run(clicks.writeStream.outputMode("append").foreachBatch(foreach_batch(handle)), checkpoint, every)


def read_fraud_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert raised, with the micro-batch that raised it."""
    return read_batches(spark, join_path(out_dir, "alerts")).distinct()
