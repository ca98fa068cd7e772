"""Recommendations against bestsellers on held-out articles, and the search against all scores."""

import random

import numpy as np

from shopstream.operators.recommend import best_items, recommend
from shopstream.plans.recommendations import article_recommendations
from tests.builders import write_shop


def test_best_items_equal_those_of_all_scores(spark):
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(30, 4)).astype("float32"), rng.normal(size=(25, 4)).astype("float32")
    owned = [[int(i) for i in rng.choice(25, n % 25, replace=False)] for n in range(30)]
    frame = spark.createDataFrame([(i, u.tolist(), o) for i, (u, o) in enumerate(zip(users, owned))], "id int, features array<float>, owned array<int>")
    articles = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "id int, features array<float>")
    want = {(u, rank + 1): i for u in range(30)
            for rank, i in enumerate(sorted(set(range(25)) - set(owned[u]), key=lambda i: -float(users[u] @ items[i]))[:5])}
    for at_once in (4, 100):
        assert {(r["user"], r["rank"]): r["item"] for r in best_items(frame, articles, 5, at_once).collect()} == want


def test_recommendations_find_more_held_out_articles_than_bestsellers(spark):
    # Made-up tastes: every user likes one of five groups of 12 articles, and owns 6 of them and 2 others. One is held out.
    rng, rows, hidden = random.Random(1), [], {}
    for u in range(200):
        liked = rng.sample([f"a{u % 5}-{i}" for i in range(12)], 7)
        hidden[f"u{u}"] = liked.pop()
        others = {f"a{rng.randrange(5)}-{rng.randrange(12)}" for _ in range(2)} - {hidden[f"u{u}"]}
        rows += [(f"u{u}", a, 4.0, True, a != "a0-0") for a in {*liked, *others}]
    got = recommend(spark.createDataFrame(rows, "userID string, articleID string, strength double, owned boolean, offered boolean"), 6).collect()
    own = {(u, a) for u, a, *_ in rows}
    assert not [r for r in got if (r["userID"], r["articleID"]) in own or r["articleID"] == "a0-0"]
    assert len(got) == len({(r["userID"], r["rank"]) for r in got}) == 6 * 200
    sold = {}
    for _, a, *_ in rows:
        sold[a] = sold.get(a, 0) + 1
    best = {u: [a for a in sorted(sold, key=lambda a: -sold[a]) if (u, a) not in own][:6] for u in hidden}
    hits = sum(hidden[r["userID"]] == r["articleID"] for r in got)
    assert hits > 120 > 3 * sum(hidden[u] in best[u] for u in hidden)


def test_no_records_give_no_recommendations(spark, tmp_path):
    import pyarrow.parquet as pq

    source = write_shop(tmp_path / "shop")
    clicks = pq.read_table(source / "app_clicks.parquet")
    for name in ("productId", "cartID"):
        clicks = clicks.append_column(name, clicks["userId"])
    pq.write_table(clicks, source / "app_clicks.parquet")
    assert article_recommendations(spark, str(source)).collect() == []
