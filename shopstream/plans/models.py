"""Learned views of the shop: behaviour segments, session fraud scores, order propensity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.timebuckets import utc_day
from shopstream.operators.models import cluster, fit_and_score
from shopstream.operators.routing import ADMIN_USER
from shopstream.operators.sessions import gap_sessions, with_session_start
from shopstream.plans.inputs import clicks, decoded_clicks, distinct_orders
from shopstream.sources.topics import distinct_records, read_table

SESSION_GAP_SECONDS = 30
FRAUD_MIN_CLICKS = 100


def _click_features(c: DataFrame, gap_seconds: float) -> DataFrame:
    per_user = c.groupBy("userId").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("productId").alias("products"),
        F.avg(F.col("knownIp").cast("double")).alias("known_ip_share"),
        F.avg((F.col("status") >= 400).cast("double")).alias("error_share"),
        F.countDistinct(utc_day(F.col("record_ts"))).alias("active_days"))
    sessions = gap_sessions(c, ["userId"], "record_ts", gap_seconds).groupBy("userId").agg(
        F.count(F.lit(1)).alias("sessions"), F.max("rows").alias("max_session_clicks"))
    return per_user.join(sessions, "userId")


def _cart_activity(spark: SparkSession, base: str, orders: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Per user: orders and the cart events (those ``before`` a time, if given) of the carts they ordered."""
    carts = orders.select("userID", "cartID").distinct()
    events = read_table(spark, base, "cart_events")
    if before is not None:
        events = events.where(F.col("record_ts") < before)
    events = distinct_records(events.select(
        "topic_partition", "record_offset", "cartID", "changeType"))
    per_cart = events.groupBy("cartID").agg(
        F.count(F.when(F.col("changeType") == "ADDED", 1)).alias("adds"),
        F.count(F.when(F.col("changeType") == "REMOVED", 1)).alias("removes"))
    per_user_carts = carts.join(per_cart, "cartID", "left").groupBy("userID").agg(
        F.sum(F.coalesce("adds", F.lit(0))).alias("cart_adds"),
        F.sum(F.coalesce("removes", F.lit(0))).alias("cart_removes"))
    per_user_orders = orders.groupBy("userID").agg(F.countDistinct("orderID").alias("orders"))
    return per_user_orders.join(per_user_carts, "userID", "left")


def user_behavior_segments(spark: SparkSession, base: str, k: int = 5,
                           gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """Users clustered by clicking, session and ordering behaviour (k-means to convergence)."""
    c = clicks(spark, base, ["userId", "productId", "knownIp", "status", "record_ts"], materialize=True)
    click_f = _click_features(c, gap_seconds)
    cart_f = _cart_activity(spark, base, distinct_orders(spark, base)).withColumnRenamed("userID", "userId")
    users = click_f.join(cart_f, "userId", "full").na.fill(0)
    logged = ["clicks", "products", "sessions", "max_session_clicks", "active_days", "orders", "cart_adds",
              "cart_removes"]
    feats = users
    for col in logged:
        feats = feats.withColumn(f"log_{col}", F.log1p(F.col(col).cast("double")))
    features = [f"log_{c}" for c in logged] + ["known_ip_share", "error_share"]
    segmented = cluster(feats, features, k)
    return segmented.select("userId", F.col("segment").cast("int").alias("segment"), *logged,
                            "known_ip_share", "error_share")


def session_click_features(spark: SparkSession, base: str, gap_seconds: float = SESSION_GAP_SECONDS,
                           admin_user: str = ADMIN_USER) -> DataFrame:
    """Per user session: size, pace, repetition and response features of its clicks."""
    c = decoded_clicks(spark, base, ["clickId", "userId", "ip", "knownIp", "status", "productId", "record_ts"]).where(
        F.col("userId") != F.lit(admin_user))
    tagged = with_session_start(c, ["userId"], "record_ts", gap_seconds, drop_copies=True)
    s = tagged.groupBy("userId", "session_start").agg(
        F.max("session_rows").alias("clicks"), F.max("record_ts").alias("session_end"),
        F.countDistinct("clickId").alias("distinct_messages"), F.countDistinct("ip").alias("ips"),
        F.countDistinct("productId").alias("products"),
        F.avg(F.col("knownIp").cast("double")).alias("known_ip_share"),
        F.avg((F.col("status") >= 400).cast("double")).alias("error_share"))
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    return (s.withColumn("duration_s", duration)
            .withColumn("clicks_per_s", F.col("clicks") / (F.col("duration_s") + 1.0))
            .withColumn("repeat_share", 1.0 - F.col("distinct_messages") / F.col("clicks"))
            .withColumn("log_products", F.log1p("products"))
            .withColumn("log_ips", F.log1p("ips")))


def fraud_click_scoring(spark: SparkSession, base: str, gap_seconds: float = SESSION_GAP_SECONDS,
                        min_clicks: int = FRAUD_MIN_CLICKS) -> DataFrame:
    """A learned fraud score per session.

    Sessions flagged by the fixed rule (at least ``min_clicks`` clicks) are
    the positive labels, but the model sees only pace, repetition, IP, product
    and response features, not the click count, so it scores bursts by their
    shape and also ranks sessions the rule would miss.
    """
    feats = session_click_features(spark, base, gap_seconds).withColumn(
        "rule_flag", F.col("clicks") >= min_clicks)
    features = ["clicks_per_s", "repeat_share", "log_products", "log_ips", "known_ip_share", "error_share"]
    shown = ["userId", "session_start", "session_end", "clicks", "clicks_per_s", "repeat_share", "rule_flag"]
    scored, _ = fit_and_score(feats.select(*dict.fromkeys(shown + features)), features, "rule_flag",
                              ["userId", "session_start"])
    return scored.select(*shown, F.col("score").alias("fraud_score"), "holdout")


def order_propensity_frame(spark: SparkSession, base: str, horizon_days: int = 2,
                           gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user: features before the cut-off and whether they ordered after it.

    The cut-off is ``horizon_days`` before the latest click; features use only
    records before it, the label only orders from it on.
    """
    all_clicks = clicks(spark, base, ["userId", "productId", "knownIp", "status", "record_ts"], materialize=True)
    cutoff = all_clicks.select(F.timestamp_micros(
        F.unix_micros(F.max("record_ts")) - F.lit(horizon_days * 86_400_000_000))).scalar()
    before = all_clicks.where(F.col("record_ts") < cutoff)
    click_f = _click_features(before, gap_seconds)
    orders = distinct_orders(spark, base)
    cart_f = _cart_activity(spark, base, orders.where(F.col("record_ts") < cutoff), cutoff).withColumnRenamed(
        "userID", "userId")
    label = (orders.where(F.col("record_ts") >= cutoff).select(F.col("userID").alias("userId")).distinct()
             .withColumn("ordered", F.lit(True)))
    users = click_f.join(cart_f, "userId", "full").na.fill(0)
    return users.join(label, "userId", "left").withColumn("ordered", F.coalesce("ordered", F.lit(False)))


def order_propensity(spark: SparkSession, base: str, horizon_days: int = 2) -> DataFrame:
    """Each user's learned probability of ordering within the horizon."""
    frame = order_propensity_frame(spark, base, horizon_days)
    logged = ["clicks", "products", "sessions", "max_session_clicks", "active_days", "orders", "cart_adds",
              "cart_removes"]
    for col in logged:
        frame = frame.withColumn(f"log_{col}", F.log1p(F.col(col).cast("double")))
    features = [f"log_{c}" for c in logged] + ["known_ip_share", "error_share"]
    scored, _ = fit_and_score(frame, features, "ordered", ["userId"])
    return scored.select("userId", F.col("score").alias("probability"), "ordered", "holdout", *logged)
