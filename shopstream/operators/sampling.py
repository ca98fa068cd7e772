"""Repeatable Bernoulli sampling keyed by record identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1_000_000


def keep_with_probability(fraction: float, seed: int, *identity: str) -> Column:
    """True for a row with probability ``fraction``, decided by a hash of ``identity``.

    Unlike ``rand(seed)`` the decision does not depend on how rows are split
    into partitions, so the same seed gives the same sample on any cluster and
    every record is decided independently (which also holds inside any stratum).
    """
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]), F.lit(_SCALE))
    return h < F.lit(int(round(fraction * _SCALE)))
