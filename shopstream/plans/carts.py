"""Cart pricing, totals, contents and cart-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.timebuckets import MICROS_PER_HOUR, utc_day
from shopstream.operators import carts
from shopstream.operators.prefix import bucketed_running
from shopstream.operators.pairs import frequent_pairs
from shopstream.plans.inputs import catalog, priced_events
from shopstream.schemas import ARTICLE_FIELDS
from shopstream.sources.topics import distinct_records, read_table

EVENT_COLS = ["topic_partition", "record_offset", "record_ts", "cartID", "articleID", "changeType"]


def price_cart_events(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct cart event with the current article's details (null when unknown)."""
    priced = priced_events(spark, base, how="left")
    return priced.select(*EVENT_COLS, "name", "category", "price", "description")


def rejected_cart_events(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cart events whose article is not in the current catalog."""
    return carts.rejected_events(read_table(spark, base, "cart_events"), catalog(spark, base))


def cart_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per cart: total of priced additions minus removals and the priced event log."""
    return carts.cart_totals(priced_events(spark, base))


def cart_total_changelog(spark: SparkSession, base: str) -> DataFrame:
    """A cart's running total after each priced event, as the cart table's change log."""
    return carts.cart_total_changelog(priced_events(spark, base))


def cart_net_contents(spark: SparkSession, base: str) -> DataFrame:
    """Per cart and article: additions, removals, net quantity and current price."""
    return carts.cart_net_contents(priced_events(spark, base))


def price_cart_events_asof(spark: SparkSession, base: str) -> DataFrame:
    """Cart events with the article version in force at the event's time.

    The version of an event is the article record of the same key with the
    greatest record_ts not after the event (ties: highest offset). Versions
    and events of one article are merged into one time line and the last
    version is carried forward with a running ``max`` over a sortable
    (time, kind, offset, version) struct; the time line is split by hour so a
    popular article is not computed in one task.
    """
    versions = distinct_records(read_table(spark, base, "article_changes")).select(
        F.col("record_key").alias("_article"), "record_ts", "record_offset",
        F.struct(*ARTICLE_FIELDS[1:]).alias("_version"))
    events = distinct_records(read_table(spark, base, "cart_events").select(
        "topic_partition", "record_offset", "record_ts", F.col("record_key").alias("cartID"),
        "articleID", "changeType"))
    v_rows = versions.select(
        "_article", "record_ts", F.lit(0).alias("_kind"), "record_offset",
        F.lit(None).cast("int").alias("topic_partition"), F.lit(None).cast("string").alias("cartID"),
        F.lit(None).cast("string").alias("articleID"), F.lit(None).cast("string").alias("changeType"),
        "_version")
    e_rows = events.select(
        F.col("articleID").alias("_article"), "record_ts", F.lit(1).alias("_kind"), "record_offset",
        "topic_partition", "cartID", "articleID", "changeType",
        F.lit(None).cast(versions.schema["_version"].dataType).alias("_version"))
    line = v_rows.unionByName(e_rows)
    stamp = F.when(F.col("_kind") == 0, F.struct(
        F.col("record_ts").alias("ts"), F.col("record_offset").alias("off"), F.col("_version").alias("v")))
    running = bucketed_running(line, ["_article"], F.floor(F.unix_micros("record_ts") / MICROS_PER_HOUR),
                               ["record_ts", "_kind", "record_offset"], {"_in_force": stamp}, how="max")
    out = running.where(F.col("_kind") == 1)
    v = F.col("_in_force.v")
    return out.select(*EVENT_COLS, v["name"].alias("name"), v["category"].alias("category"),
                      v["price"].alias("price"), v["description"].alias("description"))


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    """Carts with events that no order names."""
    events = distinct_records(read_table(spark, base, "cart_events").select(
        "topic_partition", "record_offset", "record_ts", "cartID"))
    ordered = read_table(spark, base, "order_events").select("cartID").distinct()
    per_cart = events.groupBy("cartID").agg(F.count(F.lit(1)).alias("events"),
                                            F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"))
    return per_cart.join(ordered, "cartID", "left_anti")


def article_cart_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per articleID (known or not): additions, removals and distinct carts."""
    events = distinct_records(read_table(spark, base, "cart_events").select(
        "topic_partition", "record_offset", "cartID", "articleID", "changeType"))
    return events.groupBy("articleID").agg(
        F.count(F.when(F.col("changeType") == "ADDED", 1)).alias("adds"),
        F.count(F.when(F.col("changeType") == "REMOVED", 1)).alias("removes"),
        F.countDistinct("cartID").alias("carts"))


def frequent_article_pairs(spark: SparkSession, base: str, min_carts: int = 2) -> DataFrame:
    """Pairs of different articles added to at least ``min_carts`` common carts."""
    added = read_table(spark, base, "cart_events").where(F.col("changeType") == "ADDED")
    return frequent_pairs(added.select("cartID", "articleID"), min_carts)


def cart_abandonment_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of a cart's first event: carts started, carts ordered, share abandoned.

    A cart counts as ordered when any order names it, whenever the order came.
    """
    events = distinct_records(read_table(spark, base, "cart_events").select(
        "topic_partition", "record_offset", "record_ts", "cartID"))
    starts = events.groupBy("cartID").agg(F.min("record_ts").alias("first_ts"))
    ordered = read_table(spark, base, "order_events").select("cartID").distinct().withColumn("ordered", F.lit(1))
    per_cart = starts.join(ordered, "cartID", "left")
    return (per_cart.groupBy(utc_day(F.col("first_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("carts"), F.count("ordered").alias("ordered_carts"))
            .withColumn("abandoned_share", 1.0 - F.col("ordered_carts") / F.col("carts")))
