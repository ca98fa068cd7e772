"""Encode and decode texts with a merge-type (BPE) SentencePiece vocabulary.

Every prefix of a word has exactly one encoding, so it has exactly one last token. The encoder
stores that token for each prefix: an Aho-Corasick automaton lists the vocabulary pieces ending
at a position, and the right one is the piece that merging would leave beside the last token of
the prefix before it. The ids are then read backwards from the end of the word. Each step looks
at a handful of candidates, so the time is linear in the length of the text, however long a word
is.

Texts are cut where no piece can span (before a blank, around a line break), and encodings of
short words are remembered by the Python worker, up to a fixed number of words.

A null text counts as empty: no ids and an empty decoded text.
"""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
from pyspark.sql import DataFrame

from shopstream.llm.arrow import map_texts
from shopstream.session import ship_by_value

BLANK = "▁"  # stands for a blank inside pieces
UNKNOWN = -1
MAX_REMEMBERED = 250_000
MAX_REMEMBERED_CHARS = 48


def read_pieces(model_file: str) -> dict:
    """Pieces with their scores, and the ids of the byte pieces, of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in ids
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    return {"pieces": pieces, "byte_ids": [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]}


class PieceEncoder:
    """Encoder and decoder for one vocabulary; cheap to ship, builds its automaton on first use."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.pieces = pieces
        self.byte_ids = byte_ids
        self.automaton = None

    def __getstate__(self):
        return {"pieces": self.pieces, "byte_ids": self.byte_ids, "automaton": None}

    def _build(self) -> None:
        import ahocorasick

        self.text_of = {i: piece for piece, (i, _) in self.pieces.items()}
        self.bytes_of = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.known_chars = {piece for piece in self.pieces if len(piece) == 1}
        multi = [piece for piece in self.pieces if len(piece) > 1]
        breaks = "" if any("\n" in piece for piece in multi) else "\n"
        self.chunks = re.compile(f"{BLANK}*[^{BLANK}{breaks}]+|{BLANK}+" + (f"|{breaks}" if breaks else ""))
        self.joined, self.remembered = {}, {}
        automaton = ahocorasick.Automaton()
        for piece, (i, _) in self.pieces.items():
            # A piece that merging never produces from its own characters is in no encoding.
            if len(piece) == 1 or self.merge(piece) == [piece]:
                automaton.add_word(piece, (i, len(piece)))
        automaton.make_automaton()
        self.automaton = automaton

    def merge(self, text: str) -> list[str]:
        """The encoding by definition: join the best-scored neighbours, leftmost first, until none is left."""
        symbols, n = list(text), len(text)
        after, before, pieces = list(range(1, n + 1)), list(range(-1, n - 1)), self.pieces
        heap = [(-pieces[p][1], i, p) for i in range(n - 1) if (p := text[i:i + 2]) in pieces]
        heapq.heapify(heap)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != joined:
                continue
            symbols[i], symbols[j], after[i] = joined, "", after[j]
            if after[i] < n:
                before[after[i]] = i
                if (p := joined + symbols[after[i]]) in pieces:
                    heapq.heappush(heap, (-pieces[p][1], i, p))
            if before[i] >= 0 and (p := symbols[before[i]] + joined) in pieces:
                heapq.heappush(heap, (-pieces[p][1], before[i], p))
        return [s for s in symbols if s]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens leaves these two tokens."""
        a, b = self.text_of[left], self.text_of[right]
        fits = self.merge(a + b) == [a, b]
        if len(self.joined) < 1_000_000:
            self.joined[left << 32 | right] = fits
        return fits

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a stretch of text that no piece reaches out of."""
        if BLANK * 2 in chunk:  # pieces of several blanks share one score, so only merging itself orders them
            return [i for s in self.merge(chunk) for i in self._ids(s)]
        n, joined, compatible = len(chunk), self.joined, self._compatible
        last: list = [None] * (n + 1)
        if not self.known_chars.issuperset(chunk):
            for i, c in enumerate(chunk):
                if c not in self.known_chars:
                    last[i + 1] = UNKNOWN
        for end, (token, length) in self.automaton.iter(chunk):
            if last[end + 1] is None:
                start = end + 1 - length
                if start:
                    previous = last[start]
                    if previous != UNKNOWN:
                        fits = joined.get(previous << 32 | token)
                        if not (compatible(previous, token) if fits is None else fits):
                            continue
                last[end + 1] = token
        ids, at, text_of = [], n, self.text_of
        while at:
            token = last[at]
            if token == UNKNOWN:
                ids.extend(reversed(self._ids(chunk[at - 1])))
                at -= 1
            else:
                ids.append(token)
                at -= len(text_of[token])
        ids.reverse()
        return ids

    def _ids(self, symbol: str) -> list[int]:
        return [self.pieces[symbol][0]] if symbol in self.pieces else [self.byte_ids[b] for b in symbol.encode()]

    def decode_chunk(self, ids: list[int]) -> str:
        """Text of ``ids`` with the blank mark still in place."""
        if self.bytes_of.keys().isdisjoint(ids):
            return "".join(map(self.text_of.__getitem__, ids))
        return b"".join(self.bytes_of.get(i) or self.text_of[i].encode() for i in ids).decode("utf-8", "replace")

    def _entry(self, chunk: str) -> tuple[int, str, str]:
        ids = self.encode_chunk(chunk)
        text = self.decode_chunk(ids)
        entry = (len(ids), ",".join(map(str, ids)), chunk if text == chunk else text)
        if len(chunk) <= MAX_REMEMBERED_CHARS and len(self.remembered) < MAX_REMEMBERED:
            self.remembered[chunk] = entry
        return entry

    def encode_and_decode(self, text: str | None) -> tuple[int, str, str]:
        """Number of ids, the ids as decimals joined by commas, and the text they decode to."""
        if not text:
            return 0, "", ""
        if self.automaton is None:
            self._build()
        known, entry = self.remembered.get, self._entry
        parts = [known(c) or entry(c) for c in self.chunks.findall(BLANK + text.replace(" ", BLANK))]
        counts, ids, texts = zip(*parts)
        return sum(counts), ",".join(ids), "".join(texts)[1:].replace(BLANK, " ")


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None,
                      digests_only: bool = False) -> DataFrame:
    """Ids of every text and the text decoded from them again.

    Returns the ``keep`` columns (all but ``text`` by default), ``n_tokens``, ``ids`` and
    ``decoded``; with ``digests_only`` SHA-256 digests stand in for the last two, which keeps
    the result small. The vocabulary is read on the driver and shipped once; it is a few MB at
    most and does not grow with the corpus.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(PieceEncoder(**read_pieces(model_file)))
    keep = [c for c in docs.columns if c != text] if keep is None else keep

    def encode(texts, _):
        rows = [encoder.value.encode_and_decode(t) for t in texts]
        if digests_only:
            sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
            return {"n_tokens": [r[0] for r in rows], "ids_sha256": [sha(r[1]) for r in rows],
                    "decoded_sha256": [sha(r[2]) for r in rows]}
        return {"n_tokens": [r[0] for r in rows], "decoded": [r[2] for r in rows],
                "ids": [np.fromstring(r[1], np.int32, sep=",") for r in rows]}

    schema = ("n_tokens bigint, ids_sha256 string, decoded_sha256 string" if digests_only
              else "n_tokens bigint, ids array<int>, decoded string")
    return map_texts(docs, text, keep, schema, encode)


ship_by_value(__name__)
