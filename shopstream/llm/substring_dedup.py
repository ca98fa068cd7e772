"""Remove passages that occur more than once in a corpus, by hashes of windows of ``length`` words.

A window that occurs at two places is a repeat, and all its words are removed. Not all windows of a corpus
are compared in full:

1. Each window goes by its prefix, the least hash among its groups of eight words. Neighbouring windows
   mostly have the same one, so a text contributes one short row for about fourteen windows.
2. A prefix that one place in the corpus holds cannot lead to a repeat: its windows drop out. Only the
   others, a small part of most corpora, are told apart by the hash of all their words.
3. Hashes with two or more windows are the repeats.

No suffix tree is built: there are no inner nodes, and no repeats of other lengths are known.

Both steps are aggregates with partial results per task, joined back to their windows, so a passage that
a third of all texts share costs one row per task and is never gathered in one place; the shared prefixes
are written before they are joined back, so that Spark can split the join where one of them is frequent. Prefixes are compared
by 64-bit hashes; among 10 million surviving windows the chance of any wrong match is below one in 100,000.

Copies of a whole text are found first, by a hash of the text, and only one of them is compared. Texts are
compressed before they are shuffled.

Words are runs of anything but blanks and the control characters 9 to 13. Null texts have no words; texts
shorter than ``length`` words keep all of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.arrow import column, map_texts, packed_texts, small_batches, unpack
from shopstream.session import ensure_checkpoint_dir, ship_by_value

GROUP = 8
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
SEPARATORS = re.compile(rb"([ \t-\r]+)")


def word_hashes(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, from the hashes of the words."""
    n = len(hashes) - length + 1
    powers = np.full(len(hashes), MULTIPLIER, np.uint64)
    inverse = np.full(n, INVERSE, np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers))])
    found = (sums[length:] - sums[:n]) * np.cumprod(inverse)
    found ^= found >> np.uint64(32)
    found *= np.uint64(MULTIPLIER)
    return found ^ found >> np.uint64(29)


def least_groups(groups: np.ndarray, length: int) -> np.ndarray:
    """For every run of ``length`` words the least hash among its groups of words."""
    reach, span = length - GROUP + 1, 1
    while span * 2 <= reach:
        groups = np.minimum(groups[:-span], groups[span:])
        span *= 2
    return np.minimum(groups[:len(groups) - (reach - span)], groups[reach - span:])


def _lists(key: list[int], **columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per text with a list for each of ``columns``."""
    arrays = [pa.array(key, pa.int64())]
    for values in columns.values():
        offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
        arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values))))
    return pa.RecordBatch.from_arrays(arrays, names=["text_key", *columns])


def _prefixes(texts: DataFrame, length: int) -> DataFrame:
    """Per text its ``prefix`` hashes, and whether it holds the last words of each of them ``twice``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys, prefixes, twice = [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.split()
                if len(words) < length:
                    continue
                groups = window_hashes(word_hashes(words), GROUP)
                ordered = np.sort(groups)
                repeated = ordered[1:][ordered[1:] == ordered[:-1]]
                found = np.unique(least_groups(groups, length))
                keys.append(key)
                prefixes.append(found.view(np.int64))
                twice.append(np.isin(found, repeated) if len(repeated) else np.zeros(len(found), bool))
            if keys:
                yield _lists(keys, prefix=prefixes, twice=twice)

    return texts.select("text_key", "text").mapInArrow(
        find, "text_key bigint, prefix array<bigint>, twice array<boolean>")


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Per packed text the ``node`` and ``position`` of the suffixes whose prefix is in its list of ``prefixes``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            nodes, positions = [], []
            keys, wanted = batch.column(0).to_pylist(), batch.column(2)
            for i, text in enumerate(batch.column(1).to_pylist()):
                hashes = word_hashes(unpack(text).split())
                shared = wanted[i].values.to_numpy().view(np.uint64)
                at = np.flatnonzero(np.isin(least_groups(window_hashes(hashes, GROUP), length), shared))
                nodes.append(window_hashes(hashes, length)[at].view(np.int64))
                positions.append(at.astype(np.int32))
            if keys:
                yield _lists(keys, node=nodes, position=positions)

    return texts.select("text_key", "text", "prefixes").mapInArrow(
        find, "text_key bigint, node array<bigint>, position array<int>")


def _rows(lists: DataFrame, *columns: str) -> DataFrame:
    """The entries of the lists as rows. Written as lists they take a third of the space."""
    return lists.select("text_key", F.explode(F.arrays_zip(*columns)).alias("e")).select("text_key", "e.*")


def repeated_positions(docs: DataFrame, text: str, doc_id: str, length: int) -> DataFrame:
    """One row per distinct text with repeats: ``text_key``, whether it has ``copies``, and the sorted start
    ``positions`` of its repeated runs of words (null for texts with copies, which repeat throughout)."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.length(text) >= 2 * length - 1).select(
        F.xxhash64(text).alias("text_key"), F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    copies = texts.groupBy("text_key").agg(F.min("id").alias("first"), (F.count("*") > 1).alias("copies")).checkpoint()

    prefixes = _rows(_prefixes(texts, length).checkpoint(), "prefix", "twice")
    shared = (prefixes.groupBy("prefix").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"),
                                             F.max("twice").alias("twice"))
              .where("a < b or twice").select("prefix").checkpoint())
    wanted = (prefixes.join(shared, "prefix").groupBy("text_key").agg(F.collect_set("prefix").alias("prefixes"))
              .join(copies, "text_key"))
    chosen = packed_texts(texts, "text").join(wanted, "text_key").where(F.col("id").eqNullSafe(F.col("first")))
    suffixes = _rows(_suffixes(chosen, length).checkpoint(), "node", "position")
    nodes = suffixes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node").checkpoint()
    found = (suffixes.join(nodes, "node").groupBy("text_key")
             .agg(F.sort_array(F.collect_set("position")).alias("positions")))
    return (copies.where("copies").select("text_key", "copies", F.lit(None).cast("array<int>").alias("positions"))
            .unionByName(found.join(copies.where("not copies"), "text_key").select("text_key", "copies", "positions")))


def kept_words(n: int, length: int, copies: bool, positions: np.ndarray | None) -> np.ndarray:
    """Which of a text's ``n`` words lie in no repeated run."""
    if n < length or not copies and positions is None:
        return np.ones(n, bool)
    if copies:
        return np.zeros(n, bool)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, positions, 1)
    np.add.at(change, positions + length, -1)
    return np.cumsum(change[:n]) == 0


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: list[str] | None = None,
                   length: int = 35, digests_only: bool = False) -> DataFrame:
    """Every document without the words of runs of ``length`` words that also start elsewhere in ``docs``.

    Returns the ``keep`` columns (all but ``text`` by default), ``n_words``, ``n_removed`` and ``kept_text``
    with the white space of the original; with ``digests_only`` the SHA-256 digest of the kept words joined
    by blanks stands in for the text.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    repeats = repeated_positions(docs, text, doc_id, length).withColumnRenamed("text_key", "__key")
    words = docs.select(*[column(c) for c in keep], F.col(text).cast("binary").alias("__words"), F.xxhash64(text).alias("__key"))
    marked = (packed_texts(words, "__words")
              .join(repeats.withColumnsRenamed({"copies": "__copies", "positions": "__positions"}), "__key", "left"))

    def remove(texts, batch):
        counts, removed, kept_texts = [], [], []
        copies, positions = batch.column("__copies").to_pylist(), batch.column("__positions")
        for i, t in enumerate(map(unpack, texts)):
            words = (t or b"").split()
            starts = positions[i].values.to_numpy() if positions[i].is_valid else None
            kept = kept_words(len(words), length, bool(copies[i]), starts)
            counts.append(len(words))
            removed.append(len(words) - int(kept.sum()))
            if digests_only:
                left = b" ".join([w for w, k in zip(words, kept) if k] if removed[-1] else words)
                kept_texts.append(hashlib.sha256(left).hexdigest())
            elif removed[-1]:
                pieces = SEPARATORS.split(t.strip())
                left = b"".join([w + s for w, s, k in zip(pieces[::2], pieces[1::2] + [b""], kept) if k])
                kept_texts.append(left.strip().decode())
            else:
                kept_texts.append(t.decode() if t is not None else None)
        return {"n_words": counts, "n_removed": removed, "kept_sha256" if digests_only else "kept_text": kept_texts}

    schema = f"n_words bigint, n_removed bigint, {'kept_sha256' if digests_only else 'kept_text'} string"
    return map_texts(marked, "__words", [*keep, "__copies", "__positions"], schema, remove, binary=True).drop(
        "__copies", "__positions")


ship_by_value(__name__)
