"""Price drops of articles, and the open carts that hold such an article at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.timebuckets import MICROS_PER_HOUR
from shopstream.operators.prefix import bucketed_neighbour, bucketed_running

# Records per bucket when an article's changelog is split along the offset order.
OFFSET_BUCKET = 1 << 16
NEVER = "timestamp'9999-01-01 00:00:00'"


def price_drops(prices: DataFrame) -> DataFrame:
    """The price records that are lower than the one before them in their article's changelog.

    ``prices`` holds each record once: topic_partition, record_offset, record_ts, articleID, price. Without a price
    on both sides there is no drop.
    """
    found = bucketed_neighbour(prices, ["articleID"], F.floor(F.col("record_offset") / OFFSET_BUCKET),
                               ["record_offset", "topic_partition"], ["price"], "_previous", direction="previous")
    return found.where(F.col("price") < F.col("_previous.price")).select(
        "topic_partition", "record_offset", "articleID", F.col("record_ts").alias("dropped_at"),
        F.col("_previous.price").alias("old_price"), F.col("price").alias("new_price"))


def carts_with_drops(drops: DataFrame, changes: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per drop and cart that holds the article then and is not ordered yet.

    ``changes`` holds cartID, articleID, record_ts and the signed quantity, ``orders`` cartID and record_ts.

    The drops of an article are numbered by time. From one change of a cart to the next, or to its order, the article
    is held through a range of these numbers. Joining by number makes no pair that is not an alert, however many
    carts and drops an article has.
    """
    ordered = orders.groupBy("cartID").agg(F.min("record_ts").alias("_ordered"))
    steps = (changes.join(drops.select("articleID").distinct(), "articleID", "left_semi")
             .groupBy("cartID", "articleID", "record_ts").agg(F.sum("quantity").alias("quantity"))
             .join(ordered, "cartID", "left").withColumn("_end", F.coalesce("_ordered", F.expr(NEVER)))
             .where(F.col("record_ts") < F.col("_end")))
    ends = steps.select("cartID", "articleID", F.col("_end").alias("record_ts"), F.lit(0).cast("bigint").alias("quantity")).distinct()
    hour = F.floor(F.unix_micros("record_ts") / MICROS_PER_HOUR)
    held = bucketed_running(steps.select(*ends.columns).unionByName(ends), ["cartID", "articleID"], hour, ["record_ts"],
                            {"held": F.col("quantity")})

    # A change counts for drops at its own time, so it stands before them.
    marks = drops.withColumnRenamed("dropped_at", "record_ts").withColumn("_drop", F.lit(1).cast("bigint"))
    line = marks.unionByName(held.drop("quantity").withColumn("_drop", F.lit(0).cast("bigint")), allowMissingColumns=True)
    numbered = bucketed_running(line, ["articleID"], hour, ["record_ts", "_drop", "record_offset", "topic_partition"],
                                {"number": F.col("_drop")})
    spans = bucketed_neighbour(numbered.where("_drop = 0").select("cartID", "articleID", "record_ts", "held", "number"),
                               ["cartID", "articleID"], hour, ["record_ts"], ["number"], "_next")
    concerned = spans.where("held > 0 and _next.number > number").select(
        "cartID", "articleID", F.explode(F.sequence(F.col("number") + 1, F.col("_next.number"))).alias("number"))
    return numbered.where("_drop = 1").drop("cartID").join(concerned, ["articleID", "number"]).select(
        "topic_partition", "record_offset", "cartID", "articleID", F.col("record_ts").alias("dropped_at"), "old_price", "new_price")
