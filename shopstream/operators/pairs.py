"""Pairs of articles added to the same carts.

Support pruning comes first: an article in fewer than ``min_carts`` carts can be in no frequent pair.
The rest is one self-join of the distinct (cart, article) rows on the cart, counted with partial
results per task. A cart holds each article of the catalog at most once, so its pairs are bounded by
the catalog, and a big cart is split by the join like any skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir


def frequent_pairs(cart_articles: DataFrame, min_carts: int = 2) -> DataFrame:
    """``(article_a, article_b, carts)`` for pairs held by at least ``min_carts`` carts.

    ``cart_articles`` has columns ``cartID`` and ``articleID``.
    """
    ensure_checkpoint_dir(cart_articles.sparkSession)
    ca = cart_articles.select("cartID", "articleID").distinct()
    support = ca.groupBy("articleID").agg(F.count(F.lit(1)).alias("_support"))
    ca = ca.join(support.where(F.col("_support") >= min_carts), "articleID").select("cartID", "articleID").checkpoint()
    a, b = ca.alias("a"), ca.alias("b")
    return (a.join(b, (F.col("a.cartID") == F.col("b.cartID")) & (F.col("a.articleID") < F.col("b.articleID")))
            .groupBy(F.col("a.articleID").alias("article_a"), F.col("b.articleID").alias("article_b"))
            .agg(F.count(F.lit(1)).alias("carts")).where(F.col("carts") >= min_carts))
