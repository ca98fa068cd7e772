"""Shared inputs derived from the topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.clicks import with_decoded_click
from shopstream.operators import carts, orders
from shopstream.operators.tables import current_rows
from shopstream.schemas import CLICK_FIELDS, USER_FIELDS
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.topics import distinct_records, read_table


def decoded_clicks(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Decodable click rows with ``columns`` and the record id, copies not yet removed.

    For operators that remove copies themselves as part of their own shuffle.
    """
    wanted = [*columns, *[c for c in ("topic_partition", "record_offset") if c not in columns]]
    raw = read_table(spark, base, "click_records")
    return with_decoded_click(raw).where("decoded").select(*wanted)


def clicks(spark: SparkSession, base: str, columns: list[str] | None = None,
           materialize: bool = False) -> DataFrame:
    """Distinct decodable clicks with the ten click fields and record metadata.

    Decoding, filtering and projection run before the de-duplication so the
    exchange carries only the needed columns of good records. With
    ``materialize`` the result is written once to the checkpoint folder, for
    queries that read it in several branches.
    """
    wanted = columns or [*CLICK_FIELDS, "record_key", "record_ts", "topic_partition", "record_offset"]
    for c in ("topic_partition", "record_offset"):
        if c not in wanted:
            wanted = [*wanted, c]
    decoded = with_decoded_click(read_table(spark, base, "click_records"))
    out = distinct_records(decoded.where("decoded").select(*wanted))
    if materialize:
        ensure_checkpoint_dir(spark)
        out = out.checkpoint()
    return out


def current_users(spark: SparkSession, base: str) -> DataFrame:
    """Current users: latest record per key, tombstoned keys removed."""
    latest = current_rows(read_table(spark, base, "user_changes"), "ID")
    return latest.select(*USER_FIELDS, F.col("record_ts").alias("updated_at"))


def catalog(spark: SparkSession, base: str) -> DataFrame:
    return carts.current_catalog(read_table(spark, base, "article_changes"))


def priced_events(spark: SparkSession, base: str, how: str = "inner") -> DataFrame:
    return carts.price_events(read_table(spark, base, "cart_events"), catalog(spark, base), how)


def distinct_orders(spark: SparkSession, base: str) -> DataFrame:
    return orders.distinct_orders(read_table(spark, base, "order_events"))


def order_state(spark: SparkSession, base: str, order_rows: DataFrame | None = None) -> DataFrame:
    o = order_rows if order_rows is not None else distinct_orders(spark, base)
    return orders.order_article_state(o, priced_events(spark, base))
