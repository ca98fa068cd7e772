"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bounds for broadcasting a lookup table, checked before the join.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def table_size(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes of ``df`` (its rows as JSON text), from one job."""
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(F.length(F.to_json(F.struct(*df.columns)))), F.lit(0)).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"])


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                         max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    The check is one cheap job over the lookup side (a catalog or a current
    table); the big side is never scanned for it. Above either bound Spark
    plans a shuffle join, which AQE may still turn into a broadcast at run
    time from the real shuffle size.
    """
    rows, size = table_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
