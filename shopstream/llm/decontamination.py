"""Find documents that contain benchmark items, with a BM25 index and block-max WAND.

The inverted index holds the test items. Its terms are runs of three words; a posting carries the
BM25 weight of the term in the item as a share of the weight of the whole item, so a passage that
contains an item scores 1 and one threshold fits long and short items. Every document is cut into
passages that overlap by more than the longest item, and every passage is a query. Postings lie in
blocks that know their largest weight; a query skips each block, and with it most passages outright,
that cannot lift an item to the threshold. All items above it are retrieved. Passages without any term of
the index are not looked at further.

A retrieved item counts only if the passage also holds most of the words of its question and most of
those of its answer. Without a column of its own, the answer is the second half of the item's text.

The index is built from blocks of items of bounded size, which are applied to the documents one
after the other, so any number of items can be searched for. Term frequencies and lengths are counted
over all items first, so an item scores the same in whichever block it lies. Words are compared in lower case and
without punctuation. Null and empty documents match nothing. Items of fewer than ``least_words`` words are ignored:
ordinary texts hold them too, so finding one is no sign of a leak.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.arrow import column, map_texts, small_batches, without
from shopstream.session import ensure_checkpoint_dir, ship_by_value

WORD = re.compile(r"\w+")
TERM_WORDS = 3
POSTINGS_PER_BLOCK = 64
K1, B = 1.2, 0.75


def item_terms(words: list[str]) -> list[tuple]:
    """The runs of words that an item is found by."""
    if len(words) < TERM_WORDS:
        return [tuple(words)]
    return list(zip(*[words[i:] for i in range(TERM_WORDS)]))


@dataclass
class ItemStatistics:
    """What the weight of a term depends on besides its own item."""
    items: int                    # number of items with words
    mean_terms: float             # different terms of an item on average
    longest: int                  # words of the longest item
    found_in: dict[tuple, int]    # number of items that hold a term; 1 for terms not listed

    @classmethod
    def of(cls, split: list[list[str]]) -> "ItemStatistics":
        terms = [set(item_terms(words)) for words in split]
        return cls(len(split), sum(map(len, terms)) / max(1, len(terms)), max(map(len, split), default=0),
                   Counter(t for found in terms for t in found))


class ItemIndex:
    """BM25 index of test items given as (id, question, answer).

    ``statistics`` are those of all items if these are only some of them.
    """

    def __init__(self, items: list[tuple[int, str, str]], threshold: float, overlap: float,
                 statistics: ItemStatistics | None = None):
        self.threshold, self.overlap = threshold, overlap
        split = [(i, WORD.findall(q.lower()), WORD.findall(a.lower())) for i, q, a in items]
        split = [x for x in split if x[1] or x[2]]
        whole = statistics or ItemStatistics.of([q + a for _, q, a in split])
        self.ids = [i for i, _, _ in split]
        self.parts = [(frozenset(q), frozenset(a)) for _, q, a in split]
        self.longest = whole.longest
        terms = [Counter(item_terms(q + a)) for _, q, a in split]
        postings: dict[tuple, list[tuple[int, float]]] = defaultdict(list)
        for n, counts in enumerate(terms):
            weights = {}
            for t, times in counts.items():
                found_in = whole.found_in.get(t, 1)
                weights[t] = (math.log(1 + (whole.items - found_in + 0.5) / (found_in + 0.5))
                              * times * (K1 + 1) / (times + K1 * (1 - B + B * len(counts) / whole.mean_terms)))
            total = sum(weights.values())
            for t, w in weights.items():
                postings[t].append((n, w / total))
        self.items = {t: [n for n, _ in p] for t, p in postings.items()}
        self.weights = {t: [w for _, w in p] for t, p in postings.items()}
        self.block_most = {t: [max(w[i:i + POSTINGS_PER_BLOCK]) for i in range(0, len(w), POSTINGS_PER_BLOCK)]
                           for t, w in self.weights.items()}
        self.most = {t: max(w) for t, w in self.weights.items()}
        self.short = any(len(t) < TERM_WORDS for t in self.items)

    def search(self, terms: set[tuple]) -> list[int]:
        """Numbers of all items whose score for ``terms`` reaches the threshold, by block-max WAND."""
        least = self.threshold - 1e-9
        if sum(self.most[t] for t in terms) < least:
            return []
        cursors = [[self.items[t][0], 0, t] for t in terms]  # current item, place in the list, term
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for k, (item, _, t) in enumerate(cursors):
                bound += self.most[t]
                if bound >= least:
                    pivot = item
                    break
            if pivot is None:
                break
            while k + 1 < len(cursors) and cursors[k + 1][0] == pivot:
                k += 1
            # The blocks that hold the pivot may rule it out, and all items up to the first block end.
            bound, skip_to = 0.0, cursors[k + 1][0] if k + 1 < len(cursors) else math.inf
            for _, place, t in cursors[:k + 1]:
                items = self.items[t]
                place = bisect_left(items, pivot, place)
                if place < len(items):
                    block = place // POSTINGS_PER_BLOCK
                    bound += self.block_most[t][block]
                    skip_to = min(skip_to, items[min(len(items), (block + 1) * POSTINGS_PER_BLOCK) - 1] + 1)
            target = pivot
            if bound < least:
                target = max(skip_to, pivot + 1)
            elif cursors[0][0] == pivot:
                if sum(self.weights[t][place] for item, place, t in cursors[:k + 1] if item == pivot) >= least:
                    found.append(pivot)
                target = pivot + 1
            for cursor in cursors[:k + 1]:
                items = self.items[cursor[2]]
                cursor[1] = bisect_left(items, target, cursor[1])
                cursor[0] = items[cursor[1]] if cursor[1] < len(items) else None
            cursors = [c for c in cursors if c[0] is not None]
        return found

    def find(self, text: str | None) -> list[int]:
        """Sorted ids of the items contained in ``text``."""
        words = WORD.findall(text.lower()) if text else []
        listed = self.items
        if not words or not self.short and listed.keys().isdisjoint(zip(words, words[1:], words[2:])):
            return []
        hits = [i for i, t in enumerate(zip(words, words[1:], words[2:])) if t in listed]
        if self.short:
            hits += [i for i in range(len(words)) for n in range(1, TERM_WORDS) if tuple(words[i:i + n]) in listed]
        matched = set()
        stride = max(self.longest, TERM_WORDS)
        for start in sorted({s for i in hits for s in (i // stride * stride, (i // stride - 1) * stride) if s >= 0}):
            passage = words[start:start + 2 * stride]
            terms = {t for n in range(1, TERM_WORDS + 1) for t in zip(*[passage[i:] for i in range(n)]) if t in listed}
            held = set(passage)
            for item in self.search(terms):
                if all(len(part & held) >= self.overlap * len(part) for part in self.parts[item]):
                    matched.add(self.ids[item])
        return sorted(matched)


def _blocks(items: DataFrame, size: int) -> Iterator[list[tuple[int, str, str]]]:
    rows = ((r[0], r[1] or "", r[2] or "") for r in items.toLocalIterator())
    while block := list(islice(rows, size)):
        yield block


def _count_terms(items: DataFrame) -> tuple[DataFrame, ItemStatistics]:
    """How many items hold each ``term`` of more than one (``n``), and the statistics without single terms."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            found = [w for q, a in texts if (w := WORD.findall((q or "").lower()) + WORD.findall((a or "").lower()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([sorted({" ".join(t) for t in item_terms(w)}) for w in found], pa.list_(pa.string())),
                 pa.array([len(w) for w in found], pa.int64())], names=["terms", "words"])

    ensure_checkpoint_dir(items.sparkSession)
    terms = items.mapInArrow(split, "terms array<string>, words bigint")
    whole = terms.agg(F.count("*"), F.avg(F.size("terms")), F.max("words")).first()
    shared = terms.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).where("n > 1")
    return shared.checkpoint(), ItemStatistics(whole[0], whole[1] or 0.0, whole[2] or 0, {})


def _block_statistics(block: list[tuple[int, str, str]], shared: DataFrame, whole: ItemStatistics) -> ItemStatistics:
    """Statistics of all items with the frequencies of the terms in one block."""
    own = {" ".join(t) for _, q, a in block for t in item_terms(WORD.findall(q.lower()) + WORD.findall(a.lower()))}
    listed = shared.sparkSession.createDataFrame(pa.table({"term": pa.array(own, pa.string())}))
    found = shared.join(F.broadcast(listed), "term", "left_semi").collect()
    return replace(whole, found_in={tuple(r["term"].split(" ")): r["n"] for r in found})


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
                         item_id: str = "item_id", question: str = "text", answer: str | None = None,
                         threshold: float = 0.5, overlap: float = 0.7, items_per_block: int = 20_000, least_words: int = 5) -> DataFrame:
    """``keep`` columns (all but ``text`` by default) and ``benchmark_items``, the ids found in each text."""
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    if answer is None:
        words = F.split(F.col(question), r"\s+")
        half = F.ceil(F.size(words) / 2).cast("int")
        parts = [F.array_join(F.slice(words, 1, half), " "), F.array_join(F.slice(words, half + 1, F.size(words)), " ")]
    else:
        parts = [F.col(question), F.col(answer)]
    length = F.regexp_count(F.concat_ws(" ", *parts), F.lit(r"[\p{L}\p{N}_]+"))
    asked = benchmark.where(F.col(item_id).isNotNull() & F.col(question).isNotNull() & (length >= least_words)).select(
        F.col(item_id).cast("bigint"), *parts)
    found = docs.select(*[column(c) for c in without(keep, ["benchmark_items"])], column(text).alias("__query"),
                        F.array().cast("array<bigint>").alias("benchmark_items"))
    shared, whole = _count_terms(asked)
    for block in _blocks(asked, items_per_block):
        statistics = _block_statistics(block, shared, whole)
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, threshold, overlap, statistics))
        found = _apply(found, index)
    return found.drop("__query")


def _apply(found: DataFrame, index) -> DataFrame:
    """Add the matches of one index block to those found before."""
    matched = map_texts(found, "__query", found.columns, "__matches array<bigint>",
                        lambda texts, _: {"__matches": [index.value.find(t) for t in texts]})
    return matched.withColumn("benchmark_items", F.array_union("benchmark_items", "__matches")).drop("__matches")


ship_by_value(__name__)
