"""Count the pieces of greedy longest-match (word-piece) tokenisation without building them.

A trie of the vocabulary is completed with failure links: when no piece continues with the next
character, the link leads to the node that remains after cutting off the longest pieces matched
so far, and the node knows how many pieces that cuts off. Counting a word is then one pass over
its characters that adds small numbers; no piece is looked up or stored, and nothing is read twice.

Words are split at white space. A word that the vocabulary cannot cover counts as one unknown
token, as word-piece tokenisers do; a null or empty text has no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstream.llm.arrow import map_texts
from shopstream.session import ship_by_value

MAX_REMEMBERED = 250_000
MAX_REMEMBERED_CHARS = 48


class PieceCounter:
    """Counts pieces for one vocabulary; pieces starting a word carry the ``start`` mark."""

    def __init__(self, pieces: list[str], start: str):
        self.pieces = pieces
        self.start = start
        self.next = None

    def __getstate__(self):
        return {"pieces": self.pieces, "start": self.start, "next": None}

    def _build(self) -> None:
        self.remembered: dict[str, int] = {}
        following: list[dict[str, int]] = [{}]
        ends = {0: False}
        for piece in self.pieces:
            node = 0
            for c in piece:
                if c not in following[node]:
                    following[node][c] = len(following)
                    ends[len(following)] = False
                    following.append({})
                node = following[node][c]
            ends[node] = True
        # link[node]: where matching goes on once the pieces at the front of the node's text are
        # cut off (None: they cannot be); cut[node]: how many pieces that are.
        link: list[int | None] = [None] * len(following)
        cut = [0] * len(following)
        level = [0]
        while level:
            deeper = []
            for parent in level:
                for c, node in following[parent].items():
                    deeper.append(node)
                    if ends[node] and node:
                        link[node], cut[node] = 0, 1
                        continue
                    rest, pieces = link[parent], cut[parent]
                    while rest is not None and c not in following[rest]:
                        pieces += cut[rest]
                        rest = link[rest]
                    if rest is not None:
                        link[node], cut[node] = following[rest][c], pieces
            level = deeper
        self.link, self.cut, self.next = link, cut, following

    def count_word(self, word: str) -> int:
        """Pieces of one word, 1 if the vocabulary cannot cover it."""
        following, link, cut = self.next, self.link, self.cut
        node = count = 0
        for c in self.start + word:
            step = following[node]
            while c not in step:
                count += cut[node]
                node = link[node]
                if node is None:
                    return 1
                step = following[node]
            node = step[c]
        while node:
            count += cut[node]
            node = link[node]
            if node is None:
                return 1
        return count

    def _remember(self, word: str) -> int:
        count = self.count_word(word)
        if len(word) <= MAX_REMEMBERED_CHARS and len(self.remembered) < MAX_REMEMBERED:
            self.remembered[word] = count
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.next is None:
            self._build()
        known, count = self.remembered.get, self._remember
        return sum([known(w) or count(w) for w in text.split()])


def token_counts(docs: DataFrame, pieces: list[str], start: str, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns of ``docs`` (all but ``text`` by default) and ``n_tokens`` of every text."""
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces, start))
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    return map_texts(docs, text, keep, "n_tokens bigint",
                     lambda texts, _: {"n_tokens": [counter.value.count(t) for t in texts]})


ship_by_value(__name__)
