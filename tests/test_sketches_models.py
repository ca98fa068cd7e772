"""Sketches stay within their error bounds; models beat chance on held-out rows."""

import random

from pyspark.sql import functions as F

from shopstream.plans import click_analytics, models
from shopstream.plans.inputs import clicks
from shopstream.sources.topics import read_table
from tests.builders import  click_payload, clicks_rows, write_shop


def test_sketches_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = {r["hour"]: r["users"] for r in click_analytics.hourly_click_counts(spark, base).collect()}
    for r in click_analytics.approx_distinct_users_hourly(spark, base).collect():
        assert abs(r["approx_users"] - exact[r["hour"]]) <= 0.05 * exact[r["hour"]]
    c = clicks(spark, base, ["status", "bytes"])
    for r in click_analytics.approx_bytes_quantiles(spark, base).collect():
        values = sorted(x[0] for x in c.where(F.col("status") == r["status"]).select("bytes").collect())
        n = len(values)
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo, hi = values.index(got), n - 1 - values[::-1].index(got)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n
    hosts = {r["host"]: r["clicks"] for r in click_analytics.referrer_host_counts(spark, base).collect() if r["host"]}
    total = sum(hosts.values())
    top = {r["host"]: r["approx_clicks"] for r in click_analytics.approx_top_referrers(spark, base).collect()}
    assert {h for h, n in hosts.items() if n >= 0.01 * total} <= set(top)
    assert all(hosts[h] >= 0.005 * total and abs(v - hosts[h]) <= 0.05 * hosts[h] for h, v in top.items())


def test_fraud_score_ranks_held_out_bursts(spark, tmp_path):
    # Made-up traffic: calm browsing sessions plus bursts of one repeated message.
    rng = random.Random(1)
    specs, offset = [], 0
    for u in range(300):
        t = u * 10_000.0
        burst = u % 5 == 0
        n = rng.randrange(100, 300) if burst else rng.randrange(3, 40)
        for i in range(n):
            t += rng.random() * 0.02 if burst else rng.random() * 20
            cid = f"b{u}" if burst else f"c{u}-{i}"
            specs.append((offset, t, cid, click_payload(cid, f"u{u}", productId=f"p{rng.randrange(50)}")))
            offset += 1
    base = str(write_shop(tmp_path, click_records=clicks_rows(specs)))
    scored = models.fraud_click_scoring(spark, base)
    held = scored.where("holdout").select("rule_flag", "fraud_score").collect()
    pos = [r["fraud_score"] for r in held if r["rule_flag"]]
    neg = [r["fraud_score"] for r in held if not r["rule_flag"]]
    assert pos and neg
    wins = sum(1 for p in pos for q in neg if p > q) / (len(pos) * len(neg))
    assert wins > 0.95


def test_model_input_is_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(n):
        computed.add(1)
        return n % 10

    digit = F.udf(counted, "long")
    rows = spark.range(400).withColumn("x", digit("id")).groupBy("id").agg(F.max("x").alias("x"))
    scored, auc = models.fit_and_score(rows.withColumn("big", F.col("x") >= 5), ["x"], "big", ["id"])
    assert all((r["score"] > 0.5) == r["big"] for r in scored.collect())
    assert auc == 1.0
    assert computed.value == 400


def test_segments_cover_users(spark, data_root):
    base = f"{data_root}/sf0.001"
    seg = models.user_behavior_segments(spark, base, k=3)
    assert seg.select("userId").distinct().count() == seg.count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}


def test_daily_users_from_hourly_sketches(spark, data_root):
    base = f"{data_root}/sf0.01"
    c = clicks(spark, base, ["userId", "record_ts"])
    exact = {r["day"]: r["n"] for r in c.groupBy(F.to_date("record_ts").alias("day"))
             .agg(F.countDistinct("userId").alias("n")).collect()}
    got = click_analytics.daily_active_users(spark, base).collect()
    assert {r["day"] for r in got} == set(exact)
    for r in got:
        assert abs(r["approx_users"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_order_propensity_beats_chance_on_held_out_users(spark, data_root):
    from shopstream.operators.models import fit_and_score

    frame = models.order_propensity_frame(spark, f"{data_root}/sf0.1")
    logged = ["clicks", "products", "sessions", "active_days", "orders", "cart_adds", "cart_removes"]
    for col in logged:
        frame = frame.withColumn(f"log_{col}", F.log1p(F.col(col).cast("double")))
    _, auc = fit_and_score(frame, [f"log_{c}" for c in logged] + ["known_ip_share", "error_share"],
                           "ordered", ["userId"])
    assert auc is not None and auc > 0.7
