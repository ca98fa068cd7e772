"""Alerts for open carts when an article they hold gets cheaper.

Prices, cart changes and orders arrive in any order. All are kept, and every micro-batch judges anew the carts and
articles it brings records of. It writes only what differs from the alerts so far: new ones, and withdrawn ones where a
late record shows that the cart was ordered, no longer held the article, or that the price did not drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.carts import signed_quantity
from shopstream.operators.price_drops import carts_with_drops, price_drops
from shopstream.session import join_path
from shopstream.sources.topics import stream_table
from shopstream.streaming.common import SNAPSHOT_EVERY, foreach_batch, keep, read_kept, run

PRICE_ROWS = "topic_partition int, record_offset bigint, record_ts timestamp, articleID string, price double"
CHANGE_ROWS = "cartID string, articleID string, record_ts timestamp, quantity bigint"
ORDER_ROWS = "cartID string, record_ts timestamp"
ALERT_ID = ["topic_partition", "record_offset", "cartID"]
ALERT_VALUES = ["articleID", "dropped_at", "old_price", "new_price"]
ALERT_ROWS = ("topic_partition int, record_offset bigint, cartID string, articleID string, dropped_at timestamp, "
              "old_price double, new_price double, withdrawn boolean, batch bigint")


def fold_changes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cartID", "articleID", "record_ts").agg(F.sum("quantity").alias("quantity"))


def fold_orders(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cartID").agg(F.min("record_ts").alias("record_ts"))


def fold_alerts(rows: DataFrame) -> DataFrame:
    """The alerts that stand: the last word on each, unless it was withdrawn."""
    last = F.max_by(F.struct(*ALERT_VALUES, "withdrawn", "batch"), "batch").alias("_last")
    return rows.groupBy(*ALERT_ID).agg(last).select(*ALERT_ID, "_last.*").where("not withdrawn")


def alert_changes(now: DataFrame, before: DataFrame, batch_id: int) -> DataFrame:
    """What to write so that the alerts ``before`` become those of ``now``."""
    values = F.struct(*ALERT_VALUES)
    both = (now.select(*ALERT_ID, values.alias("_now"))
            .unionByName(before.select(*ALERT_ID, values.alias("_before")), allowMissingColumns=True)
            .groupBy(*ALERT_ID).agg(F.max("_now").alias("_now"), F.max("_before").alias("_before")))
    return both.where(~F.col("_now").eqNullSafe(F.col("_before"))).select(
        *ALERT_ID, F.coalesce("_now", "_before").alias("_alert"), F.col("_now").isNull().alias("withdrawn")).select(
        *ALERT_ID, "_alert.*", "withdrawn", F.lit(batch_id).cast("bigint").alias("batch"))


def run_price_drop_alerts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, every: str | None = None,
                          snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery | None:
    """Raise and withdraw alerts below ``out_dir/alerts`` while catalog, carts and orders all change."""
    def topic(name: str, kind: str, *columns) -> DataFrame:
        return stream_table(spark, source_dir, name, max_files_per_trigger).select(
            F.lit(kind).alias("kind"), "topic_partition", "record_offset", "record_ts", *columns)

    prices = topic("article_changes", "price", F.col("record_key").alias("articleID"), "price")
    changes = topic("cart_events", "change", "cartID", "articleID", signed_quantity().cast("bigint").alias("quantity"))
    orders = topic("order_events", "order", "cartID")
    records = (prices.unionByName(changes, allowMissingColumns=True).unionByName(orders, allowMissingColumns=True)
               .dropDuplicates(["kind", "topic_partition", "record_offset"]))
    paths = {kind: join_path(out_dir, kind) for kind in ("prices", "changes", "orders", "alerts")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new_prices = batch.where("kind = 'price'").select("topic_partition", "record_offset", "record_ts", "articleID", "price")
        new_changes = fold_changes(batch.where("kind = 'change'"))
        new_orders = fold_orders(batch.where("kind = 'order'"))
        keep(new_prices, paths["prices"], batch_id, lambda rows: rows, snapshot_every)
        keep(new_changes, paths["changes"], batch_id, fold_changes, snapshot_every)
        keep(new_orders, paths["orders"], batch_id, fold_orders, snapshot_every)

        carts = batch.where("kind <> 'price'").select("cartID", F.lit(True).alias("_cart")).distinct()
        articles = new_prices.select("articleID", F.lit(True).alias("_article")).distinct()

        def touched(rows: DataFrame) -> DataFrame:
            return rows.join(carts, "cartID", "left").join(articles, "articleID", "left").where("_cart or _article").select(*rows.columns)

        now = carts_with_drops(price_drops(read_kept(session, paths["prices"], PRICE_ROWS, batch_id + 1)),
                               touched(read_kept(session, paths["changes"], CHANGE_ROWS, batch_id + 1)),
                               read_kept(session, paths["orders"], ORDER_ROWS, batch_id + 1))
        before = touched(fold_alerts(read_kept(session, paths["alerts"], ALERT_ROWS, batch_id)))
        keep(alert_changes(now, before, batch_id), paths["alerts"], batch_id, fold_alerts, snapshot_every)

    return run(records.writeStream.outputMode("append").foreachBatch(foreach_batch(handle)), checkpoint, every)


def standing_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised and not withdrawn."""
    return fold_alerts(read_kept(spark, join_path(out_dir, "alerts"), ALERT_ROWS)).select(*ALERT_ID, *ALERT_VALUES)
