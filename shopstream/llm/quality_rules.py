"""Keep or drop documents by a table of thresholds on simple text measures.

The table is compiled into one projection of built-in functions, so a rule costs no extra pass and
no user code runs per row. A measure outside the limits of any rule drops the document. Base
checks (too few words, too much repetition) come first.

Words are runs of anything but blanks and the control characters 9 to 13. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.arrow import column, without

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
COUNTS = ("n_words", "word_chars", "n_symbols")

# Frequent function words of English, German, French and Spanish. Running text holds many of them.
STOP_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au avec dans de des du est et la le les par pas pour que qui sur un une "
    "al con del el en las los no para por se su una y").split()


@dataclass(frozen=True)
class Rule:
    """A measure must lie in [least, most] in texts of at least ``from_words`` words."""
    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0


RULES = (
    Rule("chars_per_word", least=2, most=20),
    Rule("symbols_per_word", most=0.1),
    Rule("repeated_line_share", most=0.3),
    Rule("stop_word_share", least=0.05, from_words=50),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, n: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text."""
    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(by_hash, lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]).eqNullSafe(True)
                                                   | (F.get(s, i + 1)["h"] == x["h"]).eqNullSafe(True)))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(starts, start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")))["n"]

    hashes = F.transform(F.sequence(F.lit(0), n - WINDOW),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(n >= WINDOW, let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
                                   .otherwise(covered(h)))).otherwise(0)


def _measures(text: Column) -> Column:
    """The counts that rules and base checks build on, as one struct."""
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                      (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated")))
        .alias("lines"),
        F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        let(F.size(w), lambda n: _repeated_words(w, n)).cast("long").alias("n_repeat_words")))


def _verdict(m: Column, rules: tuple[Rule, ...]) -> Column:
    """Whether the measures ``m`` satisfy every rule."""
    measures = {
        "chars_per_word": m["word_chars"] / m["n_words"],
        "symbols_per_word": m["n_symbols"] / m["n_words"],
        "repeated_line_share": m["lines"]["repeated"] / m["lines"]["n"],
        "stop_word_share": m["n_stop_words"] / m["n_words"],
    }
    verdict = F.lit(True)
    for rule in rules:
        verdict &= (m["n_words"] < rule.from_words) | measures[rule.measure].between(rule.least, rule.most)
    return verdict


def apply_rules(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``keep`` columns (all but ``text`` by default), the counts, ``base_failed`` and ``kept``."""
    keep = without([c for c in docs.columns if c != text] if keep is None else keep,
                   [*COUNTS, "n_dup_lines", "n_repeat_words", "base_failed", "kept"])
    measured = docs.select(*[column(c) for c in keep], _measures(F.coalesce(F.col(text), F.lit(""))).alias("__m"))
    m = F.col("__m")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    return measured.select(
        *[column(c) for c in keep], *[m[c].alias(c) for c in COUNTS],
        m["lines"]["repeated"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), F.when(failed, False).otherwise(_verdict(m, rules)).alias("kept"))
