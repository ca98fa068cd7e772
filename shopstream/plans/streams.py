"""Streaming queries run over a tables folder until everything available is processed.

Each call works in a fresh folder below ``spark.checkpoint.dir`` (checkpoint
and output side by side) and returns the job's final output. The ``run_*``
functions in ``shopstream.streaming`` take explicit folders for production
use, where a restart with the same checkpoint resumes the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.session import join_path, new_work_dir
from shopstream.streaming import alerts, carts, clicks, holds, price_alerts, tables


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    work = new_work_dir(spark, name)
    return join_path(work, "out"), join_path(work, "checkpoint")


def click_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each click record once, delivered through a checkpointed stream."""
    out, ckpt = _dirs(spark, "click_stream_dedup")
    clicks.run_click_dedup(spark, base, out, ckpt)
    return clicks.read_click_dedup(spark, out)


def click_routing_stream(spark: SparkSession, base: str) -> DataFrame:
    """Clicks routed by a checkpointed stream into filtered, erroneous and dead-letter outputs."""
    out, ckpt = _dirs(spark, "click_routing_stream")
    clicks.run_click_routing(spark, base, out, ckpt)
    return clicks.read_click_routing(spark, out)


def click_sessions_no_grace_stream(spark: SparkSession, base: str) -> DataFrame:
    """Closed click sessions per user from a stream that accepts no late clicks."""
    out, ckpt = _dirs(spark, "click_sessions_no_grace_stream")
    clicks.run_sessions_no_grace(spark, base, out, ckpt)
    return clicks.read_sessions_no_grace(spark, out)


def click_fraud_stream(spark: SparkSession, base: str) -> DataFrame:
    """Fraud alerts raised while sessions are open, with current contact details."""
    out, ckpt = _dirs(spark, "click_fraud_stream")
    alerts.run_fraud_alerts(spark, base, out, ckpt)
    return alerts.read_fraud_alerts(spark, out)


def user_directory_stream(spark: SparkSession, base: str) -> DataFrame:
    """Current users kept by a checkpointed stream over the user changelog."""
    out, ckpt = _dirs(spark, "user_directory_stream")
    tables.run_user_directory(spark, base, out, ckpt)
    return spark.table("current_users")


def article_feed_merge_stream(spark: SparkSession, base: str) -> DataFrame:
    """The article table kept by a checkpointed stream over the change feed."""
    out, ckpt = _dirs(spark, "article_feed_merge_stream")
    tables.run_article_feed_merge(spark, base, out, ckpt)
    return tables.merged_article_table(spark, out)


def cart_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Cart totals and logs kept current by a checkpointed streaming aggregation."""
    out, ckpt = _dirs(spark, "cart_totals_stream")
    carts.run_cart_totals(spark, base, out, ckpt)
    return carts.cart_totals_table(spark, out)


def cart_order_match_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streamed orders priced against their cart's state as processed so far."""
    out, ckpt = _dirs(spark, "cart_order_match_stream")
    carts.run_order_matching(spark, base, out, ckpt)
    return carts.matched_orders(spark, out)


def high_value_customers_stream(spark: SparkSession, base: str) -> DataFrame:
    """Final high-value sessions emitted by a stream after a 2-second grace."""
    out, ckpt = _dirs(spark, "high_value_customers_stream")
    carts.run_high_value_customers(spark, base, out, ckpt)
    return carts.high_value_sessions(spark, out)


def order_fraud_hold_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every order and whether to hold it, because its user tripped the click-fraud rule before."""
    out, ckpt = _dirs(spark, "order_fraud_hold_stream")
    holds.run_order_holds(spark, base, out, ckpt)
    return holds.order_decisions(spark, out)


def price_drop_alerts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Open carts that held an article when it got cheaper, kept right by a stream over catalog, carts and orders."""
    out, ckpt = _dirs(spark, "price_drop_alerts_stream")
    price_alerts.run_price_drop_alerts(spark, base, out, ckpt)
    return price_alerts.standing_alerts(spark, out)
