"""Positions of rows within ordered groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir


def with_positions(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` (from 0) in their ``group`` by ``order``, and the ``size`` of the group.

    Nulls come first, and null groups are groups. The rows are sorted as a whole into ranges, so a group that
    holds most of them is spread over many tasks; the groups' parts are then counted, not their rows. The
    sorted rows are written once, so that equal rows keep their places if a task is repeated.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = (rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
              .withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}).checkpoint())
    parts = placed.groupBy(*group, "__part").agg(F.min("__row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    before = F.sum("n").over(whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = parts.select(*[F.col(g).alias(f"__{g}") for g in group], F.col("__part").alias("__in"),
                          (before - F.col("first")).alias("__shift"), F.sum("n").over(whole).alias("size"))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in group], F.col("__part") == F.col("__in"))
    return placed.join(starts, same).select(
        *rows.columns, (F.col("__row") + F.col("__shift")).alias("position"), "size")
