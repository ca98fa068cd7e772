"""Routing of raw click records into filtered, erroneous and dead-letter outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.clicks import with_decoded_click
from shopstream.schemas import CLICK_FIELDS

ADMIN_USER = "9000"
ROUTES = ["filtered", "erroneous", "dead_letter"]
RECORD_META = ["record_key", "record_ts", "topic_partition", "record_offset"]


def route_column(admin_user: str = ADMIN_USER) -> Column:
    """'dead_letter' when not decoded, 'erroneous' for the admin user (exact text), else 'filtered'."""
    return (F.when(~F.col("decoded"), F.lit("dead_letter"))
            .when(F.col("userId") == F.lit(admin_user), F.lit("erroneous"))
            .otherwise(F.lit("filtered")))


def route_clicks(records: DataFrame, admin_user: str = ADMIN_USER) -> DataFrame:
    """Every input row with ``route``, the decoded click fields, ``reason`` and record metadata.

    Row-wise only (no shuffle), so it serves batch and streaming alike; the
    caller removes re-read records.
    """
    decoded = with_decoded_click(records)
    return decoded.select(route_column(admin_user).alias("route"), *CLICK_FIELDS, *RECORD_META,
                          "payload", "reason")
