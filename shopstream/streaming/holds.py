"""Hold orders of users who tripped the click-fraud rule before ordering.

Clicks and orders arrive in any order. Both are kept, and every micro-batch decides anew on all orders of the
users it brings records of: a late click can flag a user earlier, later or, by joining sessions, not at all at
that time. The last decision on an order counts, so the final result does not depend on the arrival order.
Only user and time of a click are kept, and only those of the batch's users are read into the decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.fraud import click_flags, hold_orders
from shopstream.operators.routing import ADMIN_USER
from shopstream.session import join_path
from shopstream.sources.topics import stream_table
from shopstream.streaming.clicks import decoded_click_stream
from shopstream.streaming.common import SNAPSHOT_EVERY, foreach_batch, keep, read_batches, read_kept, run, write_batch

CLICK_ROWS = "userId string, record_ts timestamp"
ORDER_ROWS = "topic_partition int, record_offset bigint, record_ts timestamp, orderID string, userID string"


def run_order_holds(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, gap_seconds: float = 30,
                    min_clicks: int = 100, admin_user: str = ADMIN_USER, max_files_per_trigger: int | None = None,
                    every: str | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery | None:
    """Decide on every streamed order while click sessions are still open, and revise decisions as clicks arrive."""
    clicks = decoded_click_stream(spark, source_dir, max_files_per_trigger).where(F.col("userId") != F.lit(admin_user)).select(
        F.lit("click").alias("kind"), "topic_partition", "record_offset", "record_ts", F.col("userId").alias("userID"))
    orders = stream_table(spark, source_dir, "order_events", max_files_per_trigger).select(
        F.lit("order").alias("kind"), "topic_partition", "record_offset", "record_ts", "userID", "orderID")
    records = clicks.unionByName(orders, allowMissingColumns=True).dropDuplicates(["kind", "topic_partition", "record_offset"])
    paths = {kind: join_path(out_dir, kind) for kind in ("clicks", "orders", "decisions")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        keep(batch.where("kind = 'click'").select(F.col("userID").alias("userId"), "record_ts"), paths["clicks"], batch_id,
             lambda rows: rows, snapshot_every)
        keep(batch.where("kind = 'order'").select("topic_partition", "record_offset", "record_ts", "orderID", "userID"),
             paths["orders"], batch_id, lambda rows: rows, snapshot_every)
        users = batch.select("userID").distinct()
        affected = read_kept(session, paths["orders"], ORDER_ROWS, batch_id + 1).join(users, "userID", "left_semi").select(
            "topic_partition", "record_offset", "record_ts", "orderID", "userID")
        seen = read_kept(session, paths["clicks"], CLICK_ROWS, batch_id + 1).join(
            affected.select(F.col("userID").alias("userId")).distinct(), "userId", "left_semi")
        write_batch(hold_orders(affected, click_flags(seen, gap_seconds, min_clicks)), paths["decisions"], batch_id)

    return run(records.writeStream.outputMode("append").foreachBatch(foreach_batch(handle)), checkpoint, every)


def order_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last decision on every order record."""
    decision = F.max_by(F.struct("orderID", "userID", "flagged_at", "held"), "batch_id").alias("d")
    return (read_batches(spark, join_path(out_dir, "decisions")).groupBy("topic_partition", "record_offset").agg(decision)
            .select("topic_partition", "record_offset", "d.*"))
