"""Recommendations from implicit feedback: matrix factorisation and an exact search for each user's best items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.prefix import bucketed_running
from shopstream.session import ensure_checkpoint_dir

ID_BUCKETS = 4096
# Items whose factors are sent to the tasks at once, and scores a task holds at once.
ITEMS_AT_ONCE = 50_000
SCORES_AT_ONCE = 4_000_000


def numbered(ids: DataFrame, column: str, out: str) -> DataFrame:
    """The distinct values of ``column`` numbered from 0 without gaps, as the factorisation wants integers."""
    values = ids.select(column).distinct().withColumns({"_all": F.lit(0), "_hash": F.pmod(F.xxhash64(column), F.lit(ID_BUCKETS))})
    counted = bucketed_running(values, ["_all"], F.col("_hash"), [column], {out: F.lit(1).cast("bigint")})
    return counted.select(column, (F.col(out) - 1).cast("int").alias(out))


def best_items(users: DataFrame, items: DataFrame, k: int, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The ``k`` items with the highest dot product for each user, as user, item and score.

    ``users`` holds id, features and owned (items to leave out), ``items`` id and features. Users stay where they are.
    Items come to them in slices of bounded size, and the best ones of all slices are ranked at the end.
    """
    def search(ids: np.ndarray, factors: np.ndarray):
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            step = max(1, SCORES_AT_ONCE // len(ids))
            for batch in batches:
                for start in range(0, len(batch), step):
                    part = batch.iloc[start:start + step]
                    scores = np.stack(part["features"].to_list()) @ factors.T
                    for row, owned in zip(scores, part["owned"]):
                        row[np.isin(ids, owned)] = -np.inf
                    best = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
                    found = pd.DataFrame({"user": np.repeat(part["id"].to_numpy(), best.shape[1]), "item": ids[best].ravel(),
                                          "score": np.take_along_axis(scores, best, axis=1).ravel()})
                    yield found[np.isfinite(found["score"])]
        return score

    found = None
    last = items.agg(F.max("id")).first()[0]
    for start in range(0, -1 if last is None else last + 1, items_at_once):
        part = items.where(F.col("id").between(start, start + items_at_once - 1)).orderBy("id").toPandas()
        if len(part):
            scored = users.mapInPandas(search(part["id"].to_numpy(), np.stack(part["features"].to_list())), "user int, item int, score float")
            found = scored if found is None else found.unionAll(scored)
    if found is None:
        return users.sparkSession.createDataFrame([], "user int, item int, score float, rank int")
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def recommend(interactions: DataFrame, k: int, rank: int = 8, iterations: int = 10, confidence: float = 2.0, regularisation: float = 0.2,
              popularity: float = 1.0, seed: int = 7) -> DataFrame:
    """``k`` articles per user that they do not own, best first: userID, rank, articleID, score.

    ``interactions`` holds one row per userID and articleID with a ``strength`` above 0, whether it is ``owned``, and
    whether the article is ``offered``.
    """
    ensure_checkpoint_dir(interactions.sparkSession)
    interactions = interactions.checkpoint()
    users, articles = numbered(interactions, "userID", "user").checkpoint(), numbered(interactions, "articleID", "item").checkpoint()
    ratings = interactions.join(users, "userID").join(articles, "articleID").select("user", "item", "strength", "owned", "offered").checkpoint()
    if ratings.isEmpty():
        return interactions.select("userID", F.lit(1).alias("rank"), "articleID", F.col("strength").cast("float").alias("score"))
    model = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=iterations,
                alpha=confidence, regParam=regularisation, seed=seed).fit(ratings)
    owned = ratings.groupBy(F.col("user").alias("id")).agg(F.collect_list(F.when(F.col("owned"), F.col("item"))).alias("owned"))
    owners = ratings.groupBy(F.col("item").alias("id")).agg(F.count(F.when(F.col("owned"), 1)).alias("owners"), F.max("offered").alias("offered"))
    most = max(owners.agg(F.max("owners")).first()[0], 1)
    # One more factor, the same for all users, adds an article's popularity to every score.
    liked = F.concat("features", F.array((F.col("owners") / most * popularity).cast("float")))
    found = best_items(model.userFactors.join(owned, "id").withColumn("features", F.concat("features", F.array(F.lit(1).cast("float")))),
                       model.itemFactors.join(owners.where("offered"), "id").select("id", liked.alias("features")), k)
    return found.join(users, "user").join(articles, "item").select("userID", "rank", "articleID", "score")
