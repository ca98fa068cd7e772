"""Cart pricing, cart totals and per-article cart contents.

Cart events are priced with the current article catalog (the latest
``article_changes`` record per key, absent when that record is a tombstone).
The catalog does not grow with the event volume, so it is broadcast after a
row-count check. Money is summed as decimal and published as double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.joins import broadcast_if_bounded
from shopstream.operators.prefix import bucketed_running
from shopstream.operators.tables import current_rows
from shopstream.schemas import ARTICLE_FIELDS, CART_ITEM_FIELDS, MONEY
from shopstream.sources.topics import distinct_records

ADDED, REMOVED = "ADDED", "REMOVED"
# Offsets per bucket when running totals are split along the offset order.
OFFSET_BUCKET = 1 << 16


def current_catalog(article_changes: DataFrame) -> DataFrame:
    """Current articles keyed by ``record_key`` with their value columns and ``updated_at``."""
    latest = current_rows(article_changes, "articleID")
    return latest.select("record_key", *ARTICLE_FIELDS, F.col("record_ts").alias("updated_at"))


def signed_price(price: str = "price", change: str = "changeType") -> Column:
    """+price for an addition, -price for a removal, as exact decimal."""
    p, change = F.col(price).cast(MONEY), F.col(change)
    return F.when(change == ADDED, p).when(change == REMOVED, -p).otherwise(F.lit(0).cast(MONEY))


def signed_quantity(change: str = "changeType") -> Column:
    change = F.col(change)
    return F.when(change == ADDED, 1).when(change == REMOVED, -1).otherwise(0)


def price_events(cart_events: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Distinct cart events with the current article's name, category, price, description.

    ``how="left"`` keeps events of unknown articles (article columns null);
    ``how="inner"`` keeps only priced events. ``cartID`` is taken from the record key.
    """
    # The key columns are never null in a cart topic; saying so up front gives every consumer of
    # these rows the same plan, so Spark can reuse one scan and exchange for all of them.
    events = distinct_records(cart_events.where(F.col("record_key").isNotNull() & F.col("articleID").isNotNull())
                              .select("topic_partition", "record_offset", "record_ts",
                                      F.col("record_key").alias("cartID"), "articleID", "changeType"))
    lookup = broadcast_if_bounded(catalog.select(
        F.col("record_key").alias("_article_key"), "name", "category", "price", "description"))
    joined = events.join(lookup, events["articleID"] == lookup["_article_key"], how)
    return joined.drop("_article_key")


def rejected_events(cart_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct cart events whose article is not in the current catalog."""
    events = distinct_records(cart_events.select(
        "topic_partition", "record_offset", "record_ts", F.col("record_key").alias("cartID"),
        "articleID", "changeType"))
    keys = broadcast_if_bounded(catalog.select(F.col("record_key").alias("articleID")))
    return events.join(keys, "articleID", "left_anti").select(
        "topic_partition", "record_offset", "record_ts", "cartID", "articleID", "changeType")


def cart_item(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in CART_ITEM_FIELDS])


def ordered_items(sort_fields: list[str]) -> Column:
    """Aggregate: the cart items of a group ordered by ``sort_fields``."""
    keyed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(sort_fields)], cart_item().alias("item"))
    return F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["item"])


def cart_totals(priced: DataFrame) -> DataFrame:
    """Per cart: ``cartPrice`` (added minus removed prices) and ``CartItems`` by offset."""
    return priced.groupBy("cartID").agg(
        F.sum(signed_price()).cast("double").alias("cartPrice"),
        ordered_items(["record_offset", "topic_partition"]).alias("CartItems"))


def cart_total_changelog(priced: DataFrame) -> DataFrame:
    """A cart's running total and event count after each of its priced events.

    Running values are split by offset range (see ``bucketed_running``) so a
    cart with a huge event log is not computed in a single task.
    """
    running = bucketed_running(
        priced, ["cartID"], F.floor(F.col("record_offset") / OFFSET_BUCKET),
        ["record_offset", "topic_partition"],
        {"running_total": signed_price(), "events_so_far": F.lit(1).cast("long")})
    return running.select(
        "cartID", "topic_partition", "record_offset", "record_ts", "articleID", "changeType",
        "price", F.col("running_total").cast("double").alias("running_total"), "events_so_far")


def cart_net_contents(priced: DataFrame) -> DataFrame:
    """Per cart and article: additions, removals, net quantity and current price."""
    return priced.groupBy("cartID", "articleID").agg(
        F.sum(F.when(F.col("changeType") == ADDED, 1).otherwise(0)).cast("long").alias("added"),
        F.sum(F.when(F.col("changeType") == REMOVED, 1).otherwise(0)).cast("long").alias("removed"),
        F.max("price").alias("price"),
    ).select("cartID", "articleID", "added", "removed", (F.col("added") - F.col("removed")).alias("net"), "price")
