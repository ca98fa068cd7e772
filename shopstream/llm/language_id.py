"""Language identification by the nearest of several centroids per language.

A text becomes a vector of letter n-gram counts (two and three bytes of its lower-cased letters,
hashed to a fixed number of dimensions), weighted by TF-IDF and scaled to length one. Each language
has several centroids, so that its kinds of text need not look alike; the language of the centroid
with the largest cosine wins. A text that is far from every centroid is rejected.

Document frequencies come from all labelled texts. Centroids are clustered from a sample of labelled
texts of bounded size. How far is too far comes from the same sample: centroids of one half of it are
compared with texts of the other half, thinned to several lengths, because short texts are farther from
every centroid. A text is rejected if it is clearly farther than nearly all labelled texts of its length.

A text that is null or has no letter is ``und`` with score 0 and rejected, as is every text if no
labelled text exists to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.arrow import map_texts, small_batches
from shopstream.llm.holdout import sampled
from shopstream.session import ship_by_value

DIMENSIONS = 4096
LENGTH_CLASSES = 16
EXCERPT = 1024    # words of a text that are looked at to find out how far is too far
MARGIN = 0.75     # a sample does not hold the oddest texts of a language, such as one word over and over
UNDETERMINED = "und"
PIECE = re.compile(r"\S{1,16}")
# ASCII letters and all bytes of longer characters stay, anything else separates words.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the text's letter n-grams."""
    b = np.frombuffer(b" " + text.lower().encode().translate(LETTERS_ONLY) + b" ", np.uint8).astype(np.uint32)
    pairs = b[:-1] << np.uint32(8) | b[1:]
    triples = pairs[:-1] << np.uint32(8) | b[2:]
    pairs, triples = pairs[pairs != 0x2020], triples[(triples >> np.uint32(8)) != 0x2020]
    hashed = np.concatenate([pairs | np.uint32(1 << 24), triples]) * np.uint32(0x9E3779B1) >> np.uint32(20)
    return np.bincount(hashed, minlength=DIMENSIONS)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vector of length one (all zero for a text without n-grams)."""
    vector = np.log1p(counts) * idf
    norm = np.sqrt(vector @ vector)
    return vector / norm if norm else vector


def length_class(counts: np.ndarray) -> int:
    """Texts of one class have at most twice as many n-grams as each other."""
    return min(int(counts.sum()).bit_length(), LENGTH_CLASSES - 1)


@dataclass
class LanguageModel:
    languages: list[str]      # language of each centroid
    centroids: np.ndarray     # one unit vector per row
    idf: np.ndarray
    least_cosine: np.ndarray  # texts below it are rejected; one value for each length class

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine with its nearest centroid, and whether the text is rejected."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        counts = ngram_counts(text)
        cosines = self.centroids @ weigh(counts, self.idf)
        best = int(np.argmax(cosines))
        score = float(min(max(cosines[best], 0.0), 1.0))
        return self.languages[best], score, score < float(self.least_cosine[length_class(counts)])


def _document_frequencies(texts: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each dimension occurs, and the number of texts; adds up one row per task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in small_batches(batches):
            for t in batch.column(0).to_pylist():
                seen[:-1] += ngram_counts(t or "") > 0
                seen[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(seen)], names=["d", "n"])

    rows = (texts.select(text).mapInArrow(count, "d bigint, n bigint").groupBy("d").agg(F.sum("n").alias("n"))
            .toPandas().sort_values("d"))
    n = rows["n"].to_numpy() if len(rows) else np.zeros(DIMENSIONS + 1, np.int64)
    return n[:-1], int(n[-1])


def _cluster(vectors: np.ndarray, k: int, seed: int = 7) -> np.ndarray:
    """Spherical k-means; fewer centroids if there are fewer texts or a cluster runs empty."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.permutation(len(vectors))[:k]]
    assigned = None
    while True:
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        if assigned is not None and np.array_equal(nearest, assigned):
            return centroids
        sums = np.array([vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        assigned = np.argmax(vectors @ centroids.T, axis=1) if len(centroids) < len(np.unique(nearest)) else nearest


def thinned(text: str, pieces: int) -> str:
    """At most ``pieces`` words from all over the text; long words, as of scripts without blanks, count as several."""
    found = PIECE.findall(text)
    return " ".join(found[::-(-len(found) // pieces)]) if found else ""


def _least_cosines(texts: list[str], centroids: np.ndarray, idf: np.ndarray, share: float) -> np.ndarray:
    """For each length class the cosine that all but ``share`` of the texts, thinned to that length, reach, less a margin."""
    found: list[list[float]] = [[] for _ in range(LENGTH_CLASSES)]
    for text in texts:
        for shorter in {thinned(text, 2 ** n) for n in range(EXCERPT.bit_length())}:
            counts = ngram_counts(shorter)
            if counts.any():
                found[length_class(counts)].append(float(np.max(centroids @ weigh(counts, idf))))
    least = np.zeros(LENGTH_CLASSES)
    for n, cosines in enumerate(found):
        # Classes without texts take the value of the next shorter one.
        least[n] = MARGIN * np.quantile(cosines, share, method="lower") if cosines else least[n - 1] if n else 0.0
    return least


def train(docs: DataFrame, learn: Column, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
          centroids_per_language: int = 4, sample_per_language: int = 500,
          rejected_share: float = 0.001) -> LanguageModel:
    """Learn from the rows of ``docs`` where ``learn`` holds and ``lang`` is known.

    At most about ``sample_per_language`` texts of a language are clustered. At most about
    ``rejected_share`` of the texts in learned languages are rejected.
    """
    known = docs.where(learn & F.col(lang).isNotNull() & F.col(text).isNotNull())
    frequencies, n = _document_frequencies(known, text)
    idf = np.log((1 + n) / (1 + frequencies)) + 1
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    wanted = F.lit(False)
    for name, size in sizes.items():
        wanted |= (F.col(lang) == name) & sampled(doc_id, min(1.0, sample_per_language / size))
    vectors = map_texts(known.where(wanted), text, [lang], "vector binary, excerpt string", lambda texts, _: {
        "vector": [weigh(ngram_counts(t), idf).astype(np.float32).tobytes() for t in texts],
        "excerpt": [thinned(t, EXCERPT) for t in texts]}).toPandas()
    languages, centroids, half_centroids, others = [], [], [], []
    for name, rows in vectors.groupby(lang):
        found = np.stack([np.frombuffer(v, np.float32) for v in rows["vector"]])
        if len(found) > 1:
            half_centroids.append(_cluster(found[::2], centroids_per_language))
            others += list(rows["excerpt"])[1::2]
        found = _cluster(found, centroids_per_language)
        languages += [name] * len(found)
        centroids.append(found)
    least = (_least_cosines(others, np.concatenate(half_centroids), idf, rejected_share) if others
             else np.zeros(LENGTH_CLASSES))
    return LanguageModel(languages, np.concatenate(centroids) if centroids else np.zeros((0, DIMENSIONS)), idf, least)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all but ``text`` by default), ``lang_pred``, ``score`` (0 to 1) and ``rejected``."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in docs.columns if c != text] if keep is None else keep

    def predict(texts, _):
        found = [shipped.value.predict(t) for t in texts]
        return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found], "rejected": [f[2] for f in found]}

    return map_texts(docs, text, keep, "lang_pred string, score double, rejected boolean", predict)


ship_by_value(__name__)
