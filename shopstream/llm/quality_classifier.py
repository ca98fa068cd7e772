"""Text quality scores from random-indexing word vectors and a small neural network.

Every word (a run of letters, of digits or of other signs) falls into one of a fixed number of
buckets, and each bucket has a sparse random index vector. The word vector of a bucket is the sum of
the index vectors seen next to it anywhere in the corpus. A document is the mean of its word vectors,
and a two-layer network turns that mean into a probability, calibrated with one temperature fitted
on labelled documents that the network did not train on. A word that repeats the one before it
falls into a bucket of its own, so that stuttering text can be told from running text.

Word vectors are counted over all documents; the network is fitted to a sample of labelled
documents of bounded size. Null and empty texts have a mean of zero and get the score of that vector.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.arrow import map_texts, small_batches
from shopstream.llm.holdout import sampled
from shopstream.session import ship_by_value

BUCKETS = 8192            # the last one holds repeated words
DIMENSIONS = 48
NONZEROS = 4
REACH = 2                 # neighbours on each side
BLOCKS = 32               # slices in which tasks hand on their sums
MAX_REMEMBERED = 500_000
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


@dataclass
class Buckets:
    """Maps words to buckets, remembering the words it has seen."""
    remembered: dict[str, int] = field(default_factory=dict)

    def of(self, text: str | None) -> np.ndarray:
        words = TOKEN.findall(text or "")
        known, new = self.remembered.get, self._new
        found = np.fromiter([b if (b := known(w)) is not None else new(w) for w in words], np.int64, len(words))
        if len(found) > 1:
            found[1:][found[1:] == found[:-1]] = BUCKETS - 1
        return found

    def _new(self, word: str) -> int:
        bucket = zlib.crc32(word.encode()) % (BUCKETS - 1)
        if len(self.remembered) < MAX_REMEMBERED:
            self.remembered[word] = bucket
        return bucket


def index_vectors(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of each bucket's random index vector."""
    rng = np.random.default_rng(seed)
    places = np.argsort(rng.random((BUCKETS, DIMENSIONS)), axis=1)[:, :NONZEROS]
    return places, rng.choice([-1.0, 1.0], (BUCKETS, NONZEROS))


def add_contexts(words: np.ndarray, documents: np.ndarray, places: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Sum of the neighbours' index vectors for every bucket; neighbours are in the same document."""
    total = np.zeros(BUCKETS * DIMENSIONS)
    for step in range(1, REACH + 1):
        same = documents[step:] == documents[:-step]
        left, right = words[:-step][same], words[step:][same]
        for word, neighbour in ((left, right), (right, left)):
            for k in range(NONZEROS):
                total += np.bincount(word * DIMENSIONS + places[neighbour, k], signs[neighbour, k], len(total))
    return total.reshape(BUCKETS, DIMENSIONS)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit word vectors of all buckets, from every text of ``docs``.

    Each task hands on one table of fixed size, in slices that are added up while they stream in.
    """
    buckets = docs.sparkSession.sparkContext.broadcast(Buckets())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        total = np.zeros((BUCKETS, DIMENSIONS))
        for batch in small_batches(batches):
            words = [buckets.value.of(t) for t in batch.column(0).to_pylist()]
            if sum(map(len, words)):
                documents = np.repeat(np.arange(len(words)), list(map(len, words)))
                total += add_contexts(np.concatenate(words), documents, places, signs)
        yield _slices(dict(enumerate(np.split(total, BLOCKS))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(values, np.float32).astype(float)
        yield _slices(sums)

    schema = "block int, vectors binary"
    slices = docs.select(text).mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect()
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    for block, values in slices:
        height = BUCKETS // BLOCKS
        vectors[block * height:(block + 1) * height] = np.frombuffer(values, np.float32).reshape(height, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _slices(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([v.astype(np.float32).tobytes() for v in sums.values()], pa.binary())],
        names=["block", "vectors"])


@dataclass
class QualityModel:
    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0
    buckets: Buckets = field(default_factory=Buckets)

    def pool(self, text: str | None) -> np.ndarray:
        """Mean word vector of a text."""
        words = self.buckets.of(text)
        if not len(words):
            return np.zeros(DIMENSIONS)
        # Weights per bucket instead of one vector per word keep memory flat for very long texts.
        found, times = np.unique(words, return_counts=True)
        return times @ self.vectors[found] / len(words)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(pooled @ w1 + b1) @ w2 + b2

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 1500, seed: int = 5) -> tuple[np.ndarray, ...]:
    """Weights of a two-layer network minimising log loss, by full-batch Adam with weight decay."""
    rng = np.random.default_rng(seed)
    scale = x.std(axis=0) + 1e-6
    centre = x.mean(axis=0)
    z = (x - centre) / scale
    weights = [rng.normal(0, DIMENSIONS ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden),
               np.zeros(())]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        h = np.tanh(z @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -30, 30))) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - h * h)
        gradients = [z.T @ back + 1e-4 * weights[0], back.sum(axis=0), h.T @ error + 1e-4 * weights[2], error.sum()]
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] - 0.01 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    w1 = weights[0] / scale[:, None]
    return w1, weights[1] - centre @ w1, weights[2], weights[3]


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """Divisor of the logits with the least log loss, from a grid of 0.25 to 8."""
    grid = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, np.where(y > 0, -logits, logits) / t).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def train(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", doc_id: str = "doc_id",
          max_labelled: int = 8000) -> QualityModel:
    """Word vectors from all of ``docs``; network and temperature from at most about ``max_labelled``
    rows of ``labels`` (``doc_id`` and a 0/1 ``label``), four fifths and one fifth of them."""
    model = QualityModel(word_vectors(docs, text), (np.zeros((DIMENSIONS, 1)), np.zeros(1), np.zeros(1), np.zeros(())))
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(doc_id, label)
    share = min(1.0, max_labelled / max(1, known.count()))
    sample = known.where(sampled(doc_id, share)).groupBy(doc_id).agg(F.max(label).cast("double").alias("__y"))
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    # The sample has a fixed bound, so it is sent to the documents and not the other way round.
    rows = map_texts(docs.join(F.broadcast(sample), doc_id), text, ["__y"], "pooled binary", lambda texts, _: {
        "pooled": [shipped.value.pool(t).tobytes() for t in texts]}).toPandas()
    if rows["__y"].nunique() < 2:
        return model
    x, y = np.stack([np.frombuffer(p) for p in rows["pooled"]]), rows["__y"].to_numpy()
    order = np.lexsort((y, *x.T[:3]))  # the same rows in the same order on every run
    order = np.random.default_rng(3).permutation(len(y))[np.argsort(order, kind="stable")]
    fitting, checking = order % 5 != 0, order % 5 == 0
    model.layers = fit_network(x[fitting], y[fitting])
    model.temperature = fit_temperature(model.logits(x[checking]), y[checking]) if checking.any() else 1.0
    return model


def score(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all but ``text`` by default) and the ``score`` (0 to 1) of every text."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    return map_texts(docs, text, keep, "score double", lambda texts, _: {
        "score": shipped.value.probability(np.stack([shipped.value.pool(t) for t in texts])) if texts else []})


ship_by_value(__name__)
