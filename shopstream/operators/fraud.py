"""Users flagged for click fraud, and the orders they place afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timebuckets import MICROS_PER_HOUR
from shopstream.operators.prefix import bucketed_running
from shopstream.operators.sessions import with_session_start


def click_flags(clicks: DataFrame, gap_seconds: float, min_clicks: int) -> DataFrame:
    """``userId`` and ``flagged_at`` of every session with ``min_clicks`` clicks: the time of that click.

    Spark keeps the first ``min_clicks`` clicks of a session per task before it compares them, so a long session
    of one user does not end up in one task.
    """
    sessions = with_session_start(clicks.select("userId", "record_ts"), ["userId"], "record_ts", gap_seconds)
    number = F.row_number().over(Window.partitionBy("userId", "session_start").orderBy("record_ts"))
    return sessions.withColumn("_n", number).where(F.col("_n") == min_clicks).select("userId", F.col("record_ts").alias("flagged_at"))


def hold_orders(orders: DataFrame, flags: DataFrame) -> DataFrame:
    """``orders`` with their user's latest flag not after the order as ``flagged_at``, and ``held`` if there is one."""
    columns = [f for f in orders.schema.fields if f.name not in ("userID", "record_ts")]
    marks = flags.select(F.col("userId").alias("userID"), F.col("flagged_at").alias("record_ts"), F.lit(0).alias("_order"),
                         *[F.lit(None).cast(f.dataType).alias(f.name) for f in columns])
    latest = bucketed_running(
        marks.unionByName(orders.withColumn("_order", F.lit(1))), ["userID"], F.floor(F.unix_micros("record_ts") / MICROS_PER_HOUR),
        ["record_ts", "_order"], {"flagged_at": F.when(F.col("_order") == 0, F.col("record_ts"))}, how="max")
    return latest.where("_order = 1").select(*orders.columns, "flagged_at", F.col("flagged_at").isNotNull().alias("held"))
