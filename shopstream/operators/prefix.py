"""Running sums and maxima per key, split into ordered buckets.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in one
task. Here the rows of a key are cut into buckets that follow the ordering
(for example an offset range or an hour); each bucket computes its local
running values in its own task, and a small window over per-bucket totals
carries the total of all earlier buckets into it. The large side is shuffled
once, by ``(key, bucket)``; the per-bucket totals are tiny.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir


def bucketed_running(df: DataFrame, keys: list[str], bucket: Column, order: list[Column | str],
                     values: Mapping[str, Column], how: str = "sum",
                     inclusive: bool = True, materialize: bool = True) -> DataFrame:
    """Add one running column per entry of ``values``.

    ``bucket`` must be non-decreasing along ``order`` within a key. ``how`` is
    ``"sum"`` or ``"max"``. With ``inclusive`` the current row counts; without
    it only earlier rows count (null when there are none for ``"max"``, 0 for
    ``"sum"``).

    The input feeds two branches (the local windows and the per-bucket
    totals) that Spark would otherwise compute twice; with ``materialize``
    it is written once to the shared checkpoint folder and read by both.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    d = df.withColumn("_pb", bucket)
    for name, value in values.items():
        d = d.withColumn(f"_pv_{name}", value)
    if materialize:
        ensure_checkpoint_dir(d.sparkSession)
        d = d.checkpoint()

    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*keys, "_pb").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = d.select("*", *[agg(f"_pv_{n}").over(local_w).alias(f"_pl_{n}") for n in values])

    # Bucket totals come from the windowed rows, which are already partitioned
    # by (key, bucket): the input is computed once and only the small carry
    # table moves again.
    totals = local.groupBy(*keys, "_pb").agg(*[agg(f"_pv_{n}").alias(f"_pt_{n}") for n in values])
    earlier_buckets = Window.partitionBy(*keys).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_pb", *[agg(f"_pt_{n}").over(earlier_buckets).alias(f"_pc_{n}") for n in values])
    joined = local.join(carry, [*keys, "_pb"], "left")

    out = joined
    for n in values:
        pc, pl = F.col(f"_pc_{n}"), F.col(f"_pl_{n}")
        if how == "sum":
            zero = F.lit(0).cast(d.schema[f"_pv_{n}"].dataType)
            combined = F.when(pc.isNull() & pl.isNull(), F.lit(None)).otherwise(
                F.coalesce(pc, zero) + F.coalesce(pl, zero))
        else:
            combined = F.greatest(pc, pl)
        out = out.withColumn(n, combined)
    helper = ["_pb"] + [f"_{p}_{n}" for n in values for p in ("pv", "pc", "pl")]
    return out.drop(*helper)


def bucketed_neighbour(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                       values: list[str], out: str, direction: str = "next",
                       materialize: bool = True) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the next (or previous) row of the key in ``order``.

    Inside each bucket a ``lead``/``lag`` window finds the neighbour; the row
    at the edge of a bucket takes the first (or last) row of the nearest
    non-empty bucket after (or before) it, found by a window over one summary
    row per bucket. ``bucket`` must be non-decreasing along ``order``; ``out``
    is null when the key has no such row.
    """
    d = df.withColumn("_nb", bucket)
    if materialize:
        ensure_checkpoint_dir(d.sparkSession)
        d = d.checkpoint()
    row = F.struct(*[F.col(c).alias(c) for c in values])
    sort = F.struct(*[F.col(c).alias(c) for c in order])
    in_bucket = Window.partitionBy(*keys, "_nb").orderBy(*order)
    step = F.lead(row).over(in_bucket) if direction == "next" else F.lag(row).over(in_bucket)
    local = d.withColumn("_local", step)

    pick = F.min_by if direction == "next" else F.max_by
    edges = local.groupBy(*keys, "_nb").agg(pick(row, sort).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy("_nb")
    neighbour_edge = F.lead("_edge").over(across) if direction == "next" else F.lag("_edge").over(across)
    carry = edges.select(*keys, "_nb", neighbour_edge.alias("_carry"))
    joined = local.join(carry, [*keys, "_nb"], "left")
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop("_nb", "_local", "_carry")
