"""Articles that users may want next, learned from what all users clicked, put into carts and ordered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.carts import signed_quantity
from shopstream.operators.joins import broadcast_if_bounded
from shopstream.operators.recommend import recommend
from shopstream.operators.routing import ADMIN_USER
from shopstream.plans.inputs import catalog
from shopstream.sources.topics import distinct_records, read_table

# How much an order and an article in the cart say about a user's taste, against the logarithm of clicks on it.
ORDERED, IN_CART = 4.0, 2.0


def taste(spark: SparkSession, base: str, before: dt.datetime | None = None) -> DataFrame:
    """One row per user and article with the strength of their interest, and whether they ordered it.

    Only records ``before`` a time count, if one is given. A cart belongs to the users who filled or ordered it. Clicks
    name a product, and count for every article of that name. The monitoring user is left out.
    """
    def records(name: str, *columns: str) -> DataFrame:
        rows = read_table(spark, base, name)
        rows = rows if before is None else rows.where(F.col("record_ts") < F.lit(before))
        return distinct_records(rows.select("topic_partition", "record_offset", *columns))

    clicks = records("app_clicks", "userId", "productId", "cartID").withColumnRenamed("userId", "userID").where(F.col("userID") != ADMIN_USER)
    owners = (clicks.where("cartID is not null").select("userID", "cartID", F.lit(False).alias("owned"))
              .unionAll(records("order_events", "userID", "cartID").select("userID", "cartID", F.lit(True)))
              .groupBy("userID", "cartID").agg(F.max("owned").alias("owned")))
    contents = (records("cart_events", "cartID", "articleID", "changeType").groupBy("cartID", "articleID")
                .agg(F.sum(signed_quantity()).alias("held")).where("held > 0"))
    carts = owners.join(contents, "cartID").select("userID", "articleID", "owned", F.when(F.col("owned"), ORDERED).otherwise(IN_CART).alias("strength"))

    articles = catalog(spark, base).select(F.col("record_key").alias("articleID"), F.col("name").alias("productId"))
    looked = (clicks.where("productId is not null").groupBy("userID", "productId").agg(F.log1p(F.count(F.lit(1))).alias("strength"))
              .join(broadcast_if_bounded(articles), "productId").select("userID", "articleID", F.lit(False).alias("owned"), "strength"))
    return carts.unionAll(looked).groupBy("userID", "articleID").agg(F.max("owned").alias("owned"), F.sum("strength").alias("strength"))


def article_recommendations(spark: SparkSession, base: str, k: int = 10, before: dt.datetime | None = None) -> DataFrame:
    """The ``k`` current articles each user is likeliest to want among those they have not ordered, best first."""
    offers = broadcast_if_bounded(catalog(spark, base).select(F.col("record_key").alias("articleID"), "name", "price"))
    known = taste(spark, base, before).join(offers.select("articleID", F.lit(True).alias("offered")), "articleID", "left")
    found = recommend(known.withColumn("offered", F.coalesce("offered", F.lit(False))), k)
    return found.join(offers, "articleID").select("userID", "rank", "articleID", "name", "price", "score")
