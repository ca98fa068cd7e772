"""Validation and merging of the article change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.timeparse import parse_iso_timestamp
from shopstream.schemas import FEED_FIELDS

CHANGE_TYPES = ["CREATED", "UPDATED", "DELETED"]


def with_validation(feed: DataFrame) -> DataFrame:
    """Add ``changed_at`` (parsed timestamp) and ``reason`` (first failed check, null if valid)."""
    parsed = feed.withColumn("changed_at", parse_iso_timestamp(F.col("timestamp")))
    not_deleted = F.col("changeType") != "DELETED"
    reason = (F.when(~F.coalesce(F.col("changeType").isin(*CHANGE_TYPES), F.lit(False)), F.lit("unknown changeType"))
              .when(F.col("changed_at").isNull(), F.lit("unparseable timestamp"))
              .when(not_deleted & ~F.coalesce(F.col("price") >= 0, F.lit(False)), F.lit("invalid price"))
              .when(not_deleted & ~F.coalesce(F.col("stock") >= 0, F.lit(False)), F.lit("invalid stock")))
    return parsed.withColumn("reason", reason)


def change_order() -> Column:
    """The order in which valid changes of one article apply."""
    return F.struct("changed_at", "topic_partition", "record_offset")


def merge_changes(valid: DataFrame) -> DataFrame:
    """Per articleId the last valid change decides: absent if DELETED, else its values.

    ``max_by`` over the change order makes the result independent of arrival
    order, and its partial aggregation keeps one row per article and split.
    """
    last = F.max_by(F.struct("changeType", *FEED_FIELDS[1:], "changed_at"), change_order())
    merged = valid.groupBy("articleId").agg(last.alias("_c")).select("articleId", "_c.*")
    return merged.where(F.col("changeType") != "DELETED").select(*FEED_FIELDS, "changed_at")
