"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint bit is the majority of that bit over the XXH64 hashes of the text's word shingles.
Texts whose fingerprints differ in at most two bits are linked, and linked texts form groups.

Links are found without comparing pairs. Each bit gets one of the seven non-zero vectors of three
bits, and each such vector defines a table whose key keeps the bits not orthogonal to it. Any two
differing bits leave some vector orthogonal to both, so every pair within the distance agrees on
the whole key of at least one table. Fingerprints that meet no other one in any table drop out.
The rest meet at points: fingerprints two bits apart share a fingerprint that is one bit from
either, so each contributes itself and its 64 neighbours, and is linked to the smallest fingerprint
seen at each of these points. The work grows with the number of distinct fingerprints, however
many of them lie close together.

A text without words has fingerprint zero and is linked like any other. Null texts count as empty.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.arrow import map_texts
from shopstream.operators.graph import connected_components
from shopstream.session import ensure_checkpoint_dir, ship_by_value

BITS = 64
SEED = 42
DISTANCE = 2
# Byte value -> its bits spread over the bytes of a 64-bit word, so that plain sums count bits.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def text_fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(words_per_shingle)]))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64)
    spread = SPREAD[hashes.view(np.uint8)].reshape(-1, 8)
    blocks = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)  # a byte counts to 255
    ones = blocks.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                 words_per_shingle: int = 3) -> DataFrame:
    """``keep`` columns (all but ``text`` by default) and the ``fingerprint`` of every text."""
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    return map_texts(docs, text, keep, "fingerprint bigint",
                     lambda texts, _: {"fingerprint": [text_fingerprint(t, words_per_shingle) for t in texts]},
                     binary=True)


def table_masks() -> list[int]:
    """Masks of the covering tables, as signed 64-bit numbers."""
    masks = []
    for vector in range(1, 2 ** (DISTANCE + 1)):
        mask = sum(1 << bit for bit in range(BITS) if ((bit % 7 + 1) & vector).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """Map each distinct ``fingerprint`` that is linked to another one to its ``group``.

    ``group`` is the smallest fingerprint reachable over links. ``prints`` holds each
    fingerprint once.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("k"))
                       for i, mask in enumerate(table_masks())])
    keyed = prints.select("fingerprint", F.explode(tables).alias("b")).select("fingerprint", "b.t", "b.k")
    met = _shared(keyed, ["t", "k"])
    candidates = keyed.join(met, ["t", "k"]).select("fingerprint").distinct()

    flips = F.array(F.lit(0), *[F.lit(1 << i if i < BITS - 1 else -(1 << i)) for i in range(BITS)])
    near = candidates.select("fingerprint", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f)))
                             .alias("point"))
    links = near.join(_shared(near, ["point"]), "point").select("fingerprint", "hub").distinct()
    return connected_components(links, "fingerprint", "hub").withColumnRenamed("component", "group")


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by several fingerprints, with the smallest of these as ``hub``."""
    return (rows.groupBy(*keys).agg(F.min("fingerprint").alias("hub"), F.max("fingerprint").alias("__last"))
            .where(F.col("hub") < F.col("__last")).drop("__last"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                          words_per_shingle: int = 3) -> DataFrame:
    """``doc_id``, further ``keep`` columns, ``fingerprint``, ``group`` (the smallest fingerprint of the text's
    group) and ``component_id`` (the smallest id in it) of every text.

    Rows with equal ids or a null id keep their rows; a group of null ids only has a null ``component_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = fingerprints(docs, text, [doc_id, *(keep or [])], words_per_shingle).checkpoint()
    firsts = printed.groupBy("fingerprint").agg(F.min(doc_id).alias("first")).checkpoint()
    grouped = firsts.join(fingerprint_groups(firsts.select("fingerprint")), "fingerprint")
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component"))
    linked = grouped.join(smallest, "group").select("fingerprint", "group", "component")
    components = firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group", "fingerprint").alias("group"), F.coalesce("component", "first").alias("component_id"))
    return printed.join(components, "fingerprint").select(
        doc_id, *(keep or []), "fingerprint", "group", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` with one document left of every group of near duplicates, that with the smallest id."""
    keyed = docs.withColumn("__copy", F.xxhash64(text))
    member = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("__id"), F.col("__copy"))
    chosen = (near_duplicate_groups(keyed, doc_id, text, ["__copy"], words_per_shingle)
              .groupBy("group").agg(F.min(member).alias("m")).select("m.__id", "m.__copy"))
    named = keyed.withColumn("__id", F.col(doc_id))
    same = named["__copy"].eqNullSafe(chosen["__copy"]) & named["__id"].eqNullSafe(chosen["__id"])
    # Rows repeated in full are one document too.
    return named.join(chosen, same, "left_semi").dropDuplicates(["__copy", "__id"]).select(docs.columns)


ship_by_value(__name__)
