"""Click analytics: sessions, fraud, bursts, traffic counts, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.text import referrer_host
from shopstream.functions.timebuckets import MICROS_PER_HOUR, utc_day, utc_hour
from shopstream.operators.graph import connected_components
from shopstream.operators.prefix import bucketed_running
from shopstream.operators.routing import ADMIN_USER
from shopstream.operators.sampling import keep_with_probability
from shopstream.operators.sessions import gap_sessions
from shopstream.plans.inputs import clicks, current_users, decoded_clicks, distinct_orders
from shopstream.schemas import CLICK_FIELDS
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.topics import distinct_records, read_table

SESSION_GAP_SECONDS = 30
FRAUD_MIN_CLICKS = 100


def user_click_sessions(spark: SparkSession, base: str, gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """Clicks per user and gap session; every user counts, admin and unknown users included."""
    c = decoded_clicks(spark, base, ["userId", "record_ts"])
    s = gap_sessions(c, ["userId"], "record_ts", gap_seconds, copies_by=["topic_partition", "record_offset"])
    return s.select("userId", "session_start", "session_end", F.col("rows").alias("clicks"))


def fraud_sessions(spark: SparkSession, base: str, gap_seconds: float = SESSION_GAP_SECONDS,
                   min_clicks: int = FRAUD_MIN_CLICKS, admin_user: str = ADMIN_USER) -> DataFrame:
    """Sessions of non-admin users with at least ``min_clicks`` clicks (repeats counted)."""
    c = decoded_clicks(spark, base, ["userId", "record_ts"]).where(F.col("userId") != F.lit(admin_user))
    s = gap_sessions(c, ["userId"], "record_ts", gap_seconds, copies_by=["topic_partition", "record_offset"])
    return s.where(F.col("rows") >= min_clicks)


def click_fraud(spark: SparkSession, base: str, gap_seconds: float = SESSION_GAP_SECONDS,
                min_clicks: int = FRAUD_MIN_CLICKS, admin_user: str = ADMIN_USER) -> DataFrame:
    """Users with a session of at least ``min_clicks`` clicks, with current contact details.

    Clicks of users that are not current users are dropped by the inner join.
    The user table grows with the shop, so no side is forced into a
    broadcast: AQE sees the real sizes after the shuffle and broadcasts the
    side that is small (usually the few flagged sessions).
    """
    flagged = fraud_sessions(spark, base, gap_seconds, min_clicks, admin_user)
    users = current_users(spark, base).drop("updated_at")
    joined = flagged.join(users, flagged["userId"] == users["ID"])
    return joined.select(
        F.col("ID").alias("userID"), "name", "mail", "address", "phone",
        F.col("rows").cast("double").alias("clickCount"), "session_start", "session_end")


def burst_messages(spark: SparkSession, base: str, min_copies: int = 2) -> DataFrame:
    """(clickId, userId) pairs delivered in at least ``min_copies`` distinct records."""
    c = clicks(spark, base, ["clickId", "userId", "record_ts"])
    return (c.groupBy("clickId", "userId")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("record_ts").alias("first_ts"),
                 F.max("record_ts").alias("last_ts"))
            .where(F.col("copies") >= min_copies))


def shared_ip_user_groups(spark: SparkSession, base: str) -> DataFrame:
    """Users grouped into connected components of shared IP addresses."""
    ensure_checkpoint_dir(spark)
    edges = clicks(spark, base, ["userId", "ip"]).select("userId", "ip").distinct().checkpoint()
    # An address used by one user links nobody; only shared addresses enter the
    # propagation rounds, and users left without one form groups of their own.
    sharing = edges.groupBy("ip").agg(F.count(F.lit(1)).alias("_users")).where(F.col("_users") >= 2)
    comp = connected_components(edges.join(sharing.select("ip"), "ip"), "userId", "ip")
    users = edges.select("userId").distinct()
    labelled = users.join(comp, "userId", "left").select(
        "userId", F.coalesce("component", "userId").alias("group_id"))
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_id").select("userId", "group_id", "group_size")


def hourly_click_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, distinct users and error responses (status >= 400) per UTC hour."""
    c = clicks(spark, base, ["userId", "status", "record_ts"])
    return (c.groupBy(utc_hour(F.col("record_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("userId").alias("users"),
                 F.sum(F.when(F.col("status") >= 400, 1).otherwise(0)).cast("long").alias("errors")))


def top_products_daily(spark: SparkSession, base: str, k: int = 10, admin_user: str = ADMIN_USER) -> DataFrame:
    """The ``k`` most clicked products per UTC day, ties by productId, admin user excluded.

    Counting first shrinks the data to one row per (day, product) before the
    ranking window, which is partitioned by day.
    """
    c = clicks(spark, base, ["userId", "productId", "record_ts"]).where(
        (F.col("userId") != F.lit(admin_user)) & F.col("productId").isNotNull())
    counts = c.groupBy(utc_day(F.col("record_ts")).alias("day"), "productId").agg(
        F.count(F.lit(1)).alias("clicks"))
    w = Window.partitionBy("day").orderBy(F.col("clicks").desc(), F.col("productId").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", "rank", "productId", "clicks"))


def referrer_host_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clicks and distinct users per normalised referring host (null host is one row)."""
    c = clicks(spark, base, ["userId", "referrer"])
    return (c.groupBy(referrer_host(F.col("referrer")).alias("host"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("userId").alias("users")))


def user_click_profile(spark: SparkSession, base: str, gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user: clicks, sessions, distinct products, known-IP clicks, first and last click."""
    c = clicks(spark, base, ["userId", "productId", "knownIp", "record_ts"], materialize=True)
    totals = c.groupBy("userId").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("productId").alias("products"),
        F.sum(F.when(F.col("knownIp"), 1).otherwise(0)).cast("long").alias("known_ip_clicks"),
        F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"))
    sessions = gap_sessions(c, ["userId"], "record_ts", gap_seconds).groupBy("userId").agg(
        F.count(F.lit(1)).alias("sessions"))
    return totals.join(sessions, "userId").select(
        "userId", "clicks", "sessions", "products", "known_ip_clicks", "first_ts", "last_ts")


def approx_distinct_users_hourly(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct users per UTC hour from a HyperLogLog sketch (DataSketches, 2^lg_config_k buckets).

    The sketch keeps exact coupons while a group is small and switches to a
    fixed-size register array as it grows (relative error about 0.8% at the
    default size), so hourly sketches stay a few KB per group on any volume.
    Sketches of hours can be unioned into days without re-reading clicks.
    """
    c = clicks(spark, base, ["userId", "record_ts"])
    return (c.groupBy(utc_hour(F.col("record_ts")).alias("hour"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_config_k)).cast("double").alias("approx_users"),
                 F.count(F.lit(1)).alias("clicks")))


def approx_bytes_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of response bytes per status (rank error 1/accuracy)."""
    c = clicks(spark, base, ["status", "bytes"])
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (c.groupBy("status").agg(F.count(F.lit(1)).alias("clicks"), q.alias("_q"))
            .select("status", "clicks", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"), F.col("_q")[2].cast("double").alias("p99")))


def approx_top_referrers(spark: SparkSession, base: str, min_share: float = 0.01) -> DataFrame:
    """Referring hosts with at least ``min_share`` of the clicks that have a host.

    Host counts come from one hash aggregate (partial counts per split, so a
    dominant host costs one row per split) and are written once to the
    checkpoint folder; the share threshold is a scalar subquery over that
    small table, so the clicks are read a single time.
    """
    c = clicks(spark, base, ["referrer"]).select(referrer_host(F.col("referrer")).alias("host"))
    ensure_checkpoint_dir(spark)
    counts = c.where(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(min_share)).select(
        "host", F.col("n").cast("double").alias("approx_clicks"))


def stratified_click_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable ``fraction`` sample, each click kept independently within its status stratum."""
    c = clicks(spark, base, [*CLICK_FIELDS, "topic_partition", "record_offset", "record_ts"])
    return c.where(keep_with_probability(fraction, seed, "topic_partition", "record_offset"))


def click_to_order_conversion(spark: SparkSession, base: str, admin_user: str = ADMIN_USER) -> DataFrame:
    """Per UTC day: users who clicked, users who ordered, users who did both."""
    clickers = (clicks(spark, base, ["userId", "record_ts"]).where(F.col("userId") != F.lit(admin_user))
                .select(utc_day(F.col("record_ts")).alias("day"), F.col("userId").alias("user"))
                .distinct().withColumn("clicked", F.lit(1)))
    buyers = (distinct_orders(spark, base)
              .select(utc_day(F.col("record_ts")).alias("day"), F.col("userID").alias("user"))
              .distinct().withColumn("ordered", F.lit(1)))
    both = clickers.join(buyers, ["day", "user"], "full")
    return both.groupBy("day").agg(
        F.count("clicked").alias("clicking_users"), F.count("ordered").alias("ordering_users"),
        F.count(F.when(F.col("clicked").isNotNull() & F.col("ordered").isNotNull(), 1)).alias("converted"))


def clicks_with_user(spark: SparkSession, base: str) -> DataFrame:
    """Every click with the clicking user's current name and mail (null for unknown users)."""
    c = clicks(spark, base, ["clickId", "userId", "record_ts"])
    # The user table grows with the shop: AQE decides from run-time sizes whether to broadcast it.
    users = current_users(spark, base).select("ID", "name", "mail")
    joined = c.join(users, c["userId"] == users["ID"], "left")
    return joined.select("topic_partition", "record_offset", "record_ts", "clickId", "userId",
                         F.col("ID").isNotNull().alias("known_user"), "name", "mail")


def hourly_user_sketches(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of the clicking users per UTC hour (a few KB each).

    Stored sketches can be unioned into any coarser period later without
    reading the clicks again.
    """
    c = clicks(spark, base, ["userId", "record_ts"])
    return (c.groupBy(utc_hour(F.col("record_ts")).alias("hour"))
            .agg(F.hll_sketch_agg("userId", lg_config_k).alias("users_sketch"), F.count(F.lit(1)).alias("clicks")))


def daily_active_users(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct clicking users per UTC day, estimated by unioning the hourly sketches."""
    hourly = hourly_user_sketches(spark, base, lg_config_k)
    daily = hourly.groupBy(utc_day(F.col("hour")).alias("day")).agg(
        F.hll_union_agg("users_sketch").alias("_sketch"), F.sum("clicks").alias("clicks"),
        F.count(F.lit(1)).alias("active_hours"))
    return daily.select("day", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_users"),
                        "clicks", "active_hours")


def session_conversion_funnel(spark: SparkSession, base: str, gap_seconds: float = SESSION_GAP_SECONDS,
                              order_window_minutes: int = 30, admin_user: str = ADMIN_USER) -> DataFrame:
    """Per UTC day of a session's start: click sessions and how many led to an order.

    Sessions are the users' 30-second-gap click sessions (admin user left
    out). An order record is credited to its user's latest session that
    started at or before it, when it came no later than
    ``order_window_minutes`` after that session's last click (last-touch
    attribution). The latest session per order is found by merging sessions
    and orders into one time line per user and carrying the latest session
    forward with a bucketed running maximum, so no session is paired with
    every order.
    """
    c = decoded_clicks(spark, base, ["userId", "record_ts"]).where(F.col("userId") != F.lit(admin_user))
    sessions = gap_sessions(c, ["userId"], "record_ts", gap_seconds,
                            copies_by=["topic_partition", "record_offset"]).select(
        "userId", "session_start", "session_end")
    orders = distinct_orders(spark, base).select(F.col("userID").alias("userId"), "record_ts")
    line = sessions.select("userId", F.col("session_start").alias("ts"), F.lit(0).alias("_kind"),
                           F.struct("session_start", "session_end").alias("_session")).unionByName(
        orders.select("userId", F.col("record_ts").alias("ts"), F.lit(1).alias("_kind"),
                      F.lit(None).cast("struct<session_start:timestamp,session_end:timestamp>").alias("_session")))
    running = bucketed_running(line, ["userId"], F.floor(F.unix_micros("ts") / MICROS_PER_HOUR),
                               ["ts", "_kind"], {"_latest": F.col("_session")}, how="max")
    window_us = order_window_minutes * 60 * 1_000_000
    credited = (running.where((F.col("_kind") == 1) & F.col("_latest").isNotNull()
                              & (F.unix_micros("ts") <= F.unix_micros("_latest.session_end") + F.lit(window_us)))
                .select("userId", F.col("_latest.session_start").alias("session_start")).distinct()
                .withColumn("_converted", F.lit(1)))
    flagged = sessions.join(credited, ["userId", "session_start"], "left")
    return (flagged.groupBy(utc_day(F.col("session_start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("_converted").alias("converted_sessions"))
            .withColumn("conversion_rate", F.col("converted_sessions") / F.col("sessions")))


def returning_users(spark: SparkSession, base: str, absence_days: int = 7) -> DataFrame:
    """Per UTC day: users who clicked again after at least ``absence_days`` days without a click.

    Clicks of the web shop and of the app count alike. Each user's clicks are first reduced to the first
    and last one of a day, so a user with millions of clicks brings a few rows to the comparison.
    """
    app = distinct_records(read_table(spark, base, "app_clicks").select("userId", "record_ts", "topic_partition",
                                                                        "record_offset"))
    both = clicks(spark, base, ["userId", "record_ts"]).select("userId", "record_ts").unionByName(
        app.select("userId", "record_ts")).where(F.col("userId").isNotNull())
    days = both.groupBy("userId", utc_day(F.col("record_ts")).alias("day")).agg(
        F.min("record_ts").alias("first"), F.max("record_ts").alias("last"))
    before = F.lag("last").over(Window.partitionBy("userId").orderBy("day"))
    absence = F.unix_micros("first") - F.unix_micros(before)
    return (days.withColumn("absence", absence).where(F.col("absence") >= absence_days * 86_400_000_000)
            .groupBy("day").agg(F.count(F.lit(1)).alias("returning_users")))
