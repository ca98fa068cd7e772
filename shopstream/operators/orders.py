"""Orders matched to their cart as it stood when the order was placed.

An order's state is the priced events of its cart with ``record_ts`` not after
the order's (an event at the same instant counts). Nothing clears a cart, so a
second order of the same cart counts it again.

Per ``(cart, article)`` the events and one probe row per order are merged in
time order and a running sum of +1/-1 gives each order the net quantity of
that article at order time (``bucketed_running`` splits long timelines by
hour). Prices come from the current catalog, so an article has one price and
an order's total is the sum over articles of price times net quantity. No
order is ever paired with individual events, so a busy cart costs
``orders x distinct articles`` rows, which is the size of the per-article
result itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.timebuckets import MICROS_PER_HOUR
from shopstream.operators.carts import signed_price, signed_quantity
from shopstream.operators.prefix import bucketed_running
from shopstream.operators.sessions import gap_sessions
from shopstream.schemas import MONEY
from shopstream.sources.topics import distinct_records

ORDER_COLS = ["topic_partition", "record_offset", "record_ts", "orderID", "userID", "cartID"]


def distinct_orders(order_events: DataFrame) -> DataFrame:
    return distinct_records(order_events.select(*ORDER_COLS))


def first_record_per_order(orders: DataFrame) -> DataFrame:
    """Each orderID once: its earliest record (record_ts, then partition, then offset)."""
    cols = [c for c in orders.columns if c != "orderID"]
    first = F.min_by(F.struct(*cols), F.struct("record_ts", "topic_partition", "record_offset"))
    return orders.groupBy("orderID").agg(first.alias("_o"), F.count(F.lit(1)).alias("copies")).select(
        "orderID", "_o.*", "copies")


def order_article_state(orders: DataFrame, priced: DataFrame) -> DataFrame:
    """One row per order record and article present in its state at order time.

    Columns: the order columns, ``articleID``, ``net`` (additions minus
    removals in the state), ``events`` (state events of the article),
    ``price`` and ``category`` of the current article.
    """
    return weighted_article_state(orders, priced.withColumns({"quantity": signed_quantity(), "weight": F.lit(1)}))


def weighted_article_state(orders: DataFrame, priced: DataFrame) -> DataFrame:
    """``order_article_state`` over rows that stand for ``weight`` events with a net ``quantity`` each."""
    articles = priced.select("cartID", "articleID", "price", "category").dropDuplicates(["cartID", "articleID"])
    probes = orders.join(articles, "cartID").select(
        *ORDER_COLS, "articleID", "price", "category",
        F.lit(1).alias("_kind"), F.lit(0).alias("_qty"), F.lit(0).alias("_ev"))
    events = priced.select(
        F.lit(None).cast("int").alias("topic_partition"), "record_offset", "record_ts",
        F.lit(None).cast("string").alias("orderID"), F.lit(None).cast("string").alias("userID"), "cartID",
        "articleID", "price", "category",
        F.lit(0).alias("_kind"), F.col("quantity").alias("_qty"), F.col("weight").alias("_ev"))
    timeline = events.unionByName(probes)
    running = bucketed_running(
        timeline, ["cartID", "articleID"], F.floor(F.unix_micros("record_ts") / MICROS_PER_HOUR),
        ["record_ts", "_kind", "record_offset"],
        {"net": F.col("_qty").cast("long"), "events": F.col("_ev").cast("long")})
    return running.where((F.col("_kind") == 1) & (F.col("events") > 0)).select(
        *ORDER_COLS, "articleID", "net", "events", "price", "category")


def order_summaries(state: DataFrame) -> DataFrame:
    """Per order record with a non-empty state: signed total and dearest candidate.

    ``state_total`` is the signed price sum of the state (decimal).
    ``item`` is the dearest article with net > 0 and price > 0, ties to the
    smallest articleID; null without a candidate. ``order_total`` is
    ``state_total``, or 0 without a candidate.
    """
    candidate = (F.col("net") > 0) & (F.col("price") > 0)
    best = F.min(F.when(candidate, F.struct((-F.col("price")).alias("neg_price"), F.col("articleID"))))
    summary = state.groupBy(*ORDER_COLS).agg(
        F.sum(F.col("price").cast(MONEY) * F.col("net")).cast(MONEY).alias("state_total"),
        best.alias("_best"))
    item = F.when(F.col("_best").isNotNull(), F.struct(
        F.col("_best.articleID").alias("articleID"), (-F.col("_best.neg_price")).alias("price")))
    return summary.select(
        *ORDER_COLS, "state_total", item.alias("item"),
        F.when(F.col("_best").isNotNull(), F.col("state_total")).otherwise(F.lit(0).cast(MONEY)).alias("order_total"))


def orders_with_cart_log(orders: DataFrame, priced: DataFrame) -> DataFrame:
    """Every order record with its state's total and event log (null when empty).

    The log is the output itself, so each order is joined to the events of its
    cart up to the order time.
    """
    ev = priced.select(F.col("cartID").alias("_cart"), F.col("record_ts").alias("_ets"),
                       F.col("record_offset").alias("_eoff"), F.col("topic_partition").alias("_etp"),
                       *[F.col(c) for c in ["articleID", "changeType", "name", "category", "price", "description"]])
    joined = orders.join(ev, (orders["cartID"] == ev["_cart"]) & (ev["_ets"] <= orders["record_ts"]), "left")
    has_event = F.col("_cart").isNotNull()
    items = F.array_sort(F.collect_list(F.when(has_event, F.struct(
        F.col("_ets").alias("_k0"), F.col("_eoff").alias("_k1"), F.col("_etp").alias("_k2"),
        F.struct(F.col("cartID"), "articleID", "changeType", "name", "category", "price", "description").alias("item")))))
    agg = joined.groupBy(*ORDER_COLS).agg(
        F.sum(F.when(has_event, signed_price())).alias("_total"), items.alias("_items"))
    return agg.select(
        *ORDER_COLS, F.col("_total").cast("double").alias("orderTotal"),
        F.when(F.size("_items") > 0, F.transform("_items", lambda x: x["item"])).alias("CartItems"))


def spend_sessions(summaries: DataFrame, gap_seconds: float) -> DataFrame:
    """Per user, orders at most ``gap_seconds`` apart form a session.

    Totals add up exactly; the session's item is the dearest order item, ties
    to the earlier order (record_ts, then orderID), or ('', 0) when no order
    has one.
    """
    best = F.min(F.when(F.col("item").isNotNull(), F.struct(
        (-F.col("item.price")).alias("neg_price"), F.col("record_ts").alias("ts"),
        F.col("orderID").alias("orderID"), F.col("item.articleID").alias("articleID"))))
    sessions = gap_sessions(
        summaries, ["userID"], "record_ts", gap_seconds,
        partial={"_total": F.sum("order_total"), "_best": best},
        merge={"_total": F.sum("_total"), "_best": F.min("_best")})
    item = F.when(F.col("_best").isNotNull(), F.struct(
        F.col("_best.articleID").alias("articleID"), (-F.col("_best.neg_price")).alias("price"))
    ).otherwise(F.struct(F.lit("").alias("articleID"), F.lit(0.0).alias("price")))
    return sessions.select(
        "userID", "session_start", "session_end", F.col("rows").alias("orders"),
        F.col("_total").cast(MONEY).alias("total"), item.alias("mostExpensiveCartItem"))


def sold_articles(orders: DataFrame, cart_events: DataFrame) -> DataFrame:
    """Per order and article with more additions than removals up to the order: ``quantity`` and ``last_event``, its last event's time.

    Articles need not be known in the catalog.
    """
    events = distinct_records(cart_events.select("topic_partition", "record_offset", "record_ts", "cartID", "articleID", "changeType")).select(
        "cartID", "articleID", "record_ts", F.lit(0).alias("_kind"), signed_quantity().cast("long").alias("_qty"))
    probes = orders.join(events.select("cartID", "articleID").distinct(), "cartID").withColumn("_kind", F.lit(1))
    line, hour = ["cartID", "articleID"], F.floor(F.unix_micros("record_ts") / MICROS_PER_HOUR)
    counted = bucketed_running(events.unionByName(probes, allowMissingColumns=True), line, hour, ["record_ts", "_kind"], {"quantity": F.col("_qty")})
    dated = bucketed_running(counted, line, hour, ["record_ts", "_kind"],
                             {"last_event": F.when(F.col("_kind") == 0, F.col("record_ts"))}, how="max")
    return dated.where("_kind = 1 and quantity > 0").select(*orders.columns, "articleID", "quantity", "last_event")
