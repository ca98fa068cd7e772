"""Cart streams: running cart totals, order-to-cart matching and high-value sessions.

The article catalog is read anew for every micro-batch, so price changes count from the next batch on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.timebuckets import MICROS_PER_SECOND
from shopstream.operators import carts as cart_operators
from shopstream.operators.carts import current_catalog, signed_quantity
from shopstream.operators.joins import broadcast_if_bounded
from shopstream.operators.orders import ORDER_COLS, order_summaries, weighted_article_state
from shopstream.operators.tables import latest_by_key
from shopstream.schemas import MONEY
from shopstream.session import join_path
from shopstream.sources.topics import read_table, stream_table
from shopstream.streaming.common import SNAPSHOT_EVERY, foreach_batch, keep, read_batches, read_kept, run, write_batch


def _priced(events: DataFrame, source_dir: str) -> DataFrame:
    """Cart events or partial rows with the current article's details; those of unknown articles are dropped."""
    catalog = broadcast_if_bounded(current_catalog(read_table(events.sparkSession, source_dir, "article_changes")).select(
        F.col("record_key").alias("_article_key"), "name", "category", "price", "description"))
    return events.join(catalog, events["articleID"] == catalog["_article_key"]).drop("_article_key")


def run_cart_totals(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery | None:
    """Keep every cart's total and log current; each batch writes the carts it changed.

    The per-cart state is the set of its events keyed by record id, so a record read twice is counted once.
    A changed cart is priced anew as a whole.
    """
    events = stream_table(spark, source_dir, "cart_events", max_files_per_trigger).select(
        "topic_partition", "record_offset", "record_ts", F.col("record_key").alias("cartID"), "articleID", "changeType")
    record = F.struct(*[c for c in events.columns if c != "cartID"])
    carts = events.groupBy("cartID").agg(F.collect_set(record).alias("_events"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("cartID", F.inline("_events"))
        write_batch(cart_operators.cart_totals(_priced(changed, source_dir)), out_dir, batch_id)

    return run(carts.writeStream.outputMode("update").foreachBatch(foreach_batch(handle)), checkpoint, every)


def cart_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current cart rows: the last written row per cart."""
    rows = read_batches(spark, out_dir)
    return latest_by_key(rows, "cartID", ["batch_id"]).select("cartID", "cartPrice", "CartItems")


CART_ROWS = "cartID string, articleID string, quantity bigint, weight bigint, last timestamp"
MATCHED_ROWS = ("topic_partition int, record_offset bigint, record_ts timestamp, orderID string, userID string, cartID string, "
                "state_total decimal(38,6), order_total decimal(38,6), item struct<articleID: string, price: double>, matched boolean")


def fold_carts(rows: DataFrame, idle_timeout_s: int | None = None) -> DataFrame:
    """One row per cart and article; carts without an event for ``idle_timeout_s`` up to the newest one are dropped."""
    folded = rows.groupBy("cartID", "articleID").agg(F.sum("quantity").alias("quantity"), F.sum("weight").alias("weight"),
                                                     F.max("last").alias("last"))
    if not idle_timeout_s:
        return folded
    ends = folded.groupBy("cartID").agg(F.unix_micros(F.max("last")).alias("_end"))
    newest = ends.agg(F.max("_end")).first()[0] or 0
    return folded.join(ends.where(F.col("_end") >= newest - idle_timeout_s * MICROS_PER_SECOND), "cartID", "left_semi")


def run_order_matching(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, cart_idle_timeout_s: int | None = None,
                       every: str | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery | None:
    """Write every streamed order with its cart total and dearest item, by the cart's state as processed so far.

    What a cart holds is kept as one row per article and batch. The orders of a micro-batch are matched to these
    rows and to the batch's own events up to their time by the running sums of the batch query, so a busy cart
    is spread over many tasks. Events of earlier batches count whatever their time, as in the shop's own services.

    Carts are kept for ever by default; ``cart_idle_timeout_s`` leaves those without a new event for that long out
    of the next snapshot.
    """
    events = stream_table(spark, source_dir, "cart_events", max_files_per_trigger).select(
        F.lit(0).alias("kind"), "topic_partition", "record_offset", "record_ts", F.col("record_key").alias("cartID"),
        "articleID", "changeType")
    orders = stream_table(spark, source_dir, "order_events", max_files_per_trigger).select(F.lit(1).alias("kind"), *ORDER_COLS)
    records = events.unionByName(orders, allowMissingColumns=True).dropDuplicates(["kind", "topic_partition", "record_offset"])
    carts_path, orders_path = join_path(out_dir, "carts"), join_path(out_dir, "orders")

    def handle(batch: DataFrame, batch_id: int) -> None:
        placed = batch.where("kind = 1").select(*ORDER_COLS)
        new = batch.where("kind = 0").select("cartID", "articleID", "record_ts", "record_offset",
                                             signed_quantity().cast("bigint").alias("quantity"), F.lit(1).cast("bigint").alias("weight"))
        held = fold_carts(read_kept(batch.sparkSession, carts_path, CART_ROWS, batch_id)).select(
            "cartID", "articleID", F.timestamp_micros(F.lit(0)).alias("record_ts"), F.lit(-1).cast("bigint").alias("record_offset"),
            "quantity", "weight")
        known = held.unionByName(new).join(placed.select("cartID").distinct(), "cartID", "left_semi")
        found = order_summaries(weighted_article_state(placed, _priced(known, source_dir)))
        ids = ["topic_partition", "record_offset"]
        matched = placed.join(found.select(*ids, "state_total", "order_total", "item", F.lit(True).alias("matched")), ids, "left")
        write_batch(matched.select(*ORDER_COLS, "state_total", "order_total", "item", F.coalesce("matched", F.lit(False)).alias("matched")),
                    orders_path, batch_id)
        changes = fold_carts(new.withColumnRenamed("record_ts", "last"))
        keep(changes, carts_path, batch_id, lambda rows: fold_carts(rows, cart_idle_timeout_s), snapshot_every)

    return run(records.writeStream.outputMode("append").foreachBatch(foreach_batch(handle)), checkpoint, every)


def matched_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, join_path(out_dir, "orders")).select(
        "topic_partition", "record_offset", "record_ts", "orderID", "userID", "cartID",
        F.col("state_total").cast("double").alias("orderTotal"), F.col("item").alias("mostExpensiveCartItem"),
        "batch_id").distinct()


def run_high_value_customers(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                             gap_seconds: int = 30, grace_seconds: int = 2, threshold: float = 20,
                             max_files_per_trigger: int | None = None, every: str | None = None) -> list[StreamingQuery | None]:
    """One final row per user session with spend above ``threshold``.

    Two streams work together: one matches orders to carts, the other reads the matched orders as they are written.
    These carry a watermark ``grace_seconds`` behind the latest order time; ``session_window`` merges sessions
    that a new order connects (totals add, the dearer item wins) and append mode emits a session once the
    watermark passes its end, so each session is written once, final.
    """
    matching = run_order_matching(spark, source_dir, out_dir, join_path(checkpoint, "orders"), max_files_per_trigger, every=every)
    matched = (spark.readStream.schema(MATCHED_ROWS).parquet(join_path(out_dir, "orders", "batch_id=*")).where("matched")
               .select("userID", "record_ts", "order_total", F.when(F.col("item").isNotNull(), F.struct(
                   (-F.col("item.price")).alias("neg_price"), F.col("record_ts").alias("ts"), "orderID",
                   F.col("item.articleID").alias("articleID"))).alias("candidate"))
               .withWatermark("record_ts", f"{grace_seconds} seconds"))
    sessions = (matched.groupBy("userID", F.session_window("record_ts", f"{gap_seconds} seconds").alias("w"))
                .agg(F.sum("order_total").alias("total"), F.min("candidate").alias("_best"), F.min("record_ts").alias("session_start"),
                     F.max("record_ts").alias("session_end")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        item = F.when(F.col("_best").isNotNull(), F.struct(
            F.col("_best.articleID").alias("articleID"), (-F.col("_best.neg_price")).alias("price"))
        ).otherwise(F.struct(F.lit("").alias("articleID"), F.lit(0.0).alias("price")))
        rows = batch.where(F.col("total") > F.lit(threshold).cast(MONEY)).select(
            "userID", F.col("total").cast("double").alias("orderTotal"), item.alias("mostExpensiveCartItem"),
            "session_start", "session_end")
        write_batch(rows, join_path(out_dir, "sessions"), batch_id)

    return [matching, run(sessions.writeStream.outputMode("append").foreachBatch(handle),
                          join_path(checkpoint, "sessions"), every)]


def high_value_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, join_path(out_dir, "sessions")).drop("batch_id").distinct()
