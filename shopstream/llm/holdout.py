"""Split documents into rows to learn from and rows held out for measuring accuracy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: str) -> Column:
    """True for about a quarter of ids, chosen by the CRC-32 of the id as text; a null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def sampled(key: str, share: float) -> Column:
    """True for about ``share`` of the keys, always the same ones and independent of the held-out fold."""
    # The hash is compared over its whole range, so that any table gets a sample of the expected size.
    return F.xxhash64(F.col(key).cast("string")).cast("double") <= F.lit((2 * share - 1) * 2.0 ** 63)
