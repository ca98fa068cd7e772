"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system message followed by pairs of a user and an assistant message; an empty
one is sound too. Only the first letter of a role counts. Edits go through the messages in order:

    D  delete the message                                      costs 3
    I  insert an empty user or assistant message before it     costs 2
    K  keep the message                                        costs 0
    R  give the message the role user or assistant             costs 2

Blank messages and those that repeat an earlier role and text must go. Keeping a text that breaks off, without
``.``, ``!`` or ``?`` at its end, costs 1 more. Of equally cheap repairs the first one in ASCII order is taken.

The edits are found by iterative deepening: a depth-first search tries them in ASCII order below a bound on
their cost, which rises to the least cost that exceeded it until a repair fits. A bound on what the rest must
cost at least, and a table of the states that failed with their budgets, keep the search short. The table
stays valid when the bound rises.

Conversations are searched in pieces of ``PIECE`` messages, one letter for the role and one for the fault of each.
A longer conversation, even one with most messages of a table, is thus spread over many tasks: every piece is
solved from each state to each state, and a walk over these few costs picks the ones that fit together.

Messages are ordered by position, nulls first, then by role and text. Null roles and texts count as one blank.
Messages without a conversation form one of their own. An empty table gives empty results.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.arrow import column
from shopstream.llm.positions import with_positions
from shopstream.session import ensure_checkpoint_dir, ship_by_value

PIECE = 1000
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
NEXT_PAIR = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEPS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL_PAIRS = {"su", "ua", "au"}
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
ORDER = ["t", "role", "head", "digest"]


def least_costs(letters: str, faults: str) -> list[int]:
    """For every message a bound that the edits from it to the end cannot undercut.

    Messages that must go cost 3 and texts that break off 1. On top, two neighbours that cannot both be kept,
    or a role that never can, cost 2; no message is counted in two such pairs.
    """
    n = len(letters)
    sure, clashes, after = [0] * (n + 1), [0] * (n + 1), n
    for i in range(n - 1, -1, -1):
        sure[i], clashes[i] = sure[i + 1], clashes[i + 1]
        if faults[i] in (BLANK, DUPLICATE):
            sure[i] += 3
            continue
        sure[i] += faults[i] == TRUNCATED
        if letters[i] not in "sua":
            clashes[i] = max(clashes[i], 1 + clashes[i + 1])
        elif after < n and letters[i] + letters[after] not in LEGAL_PAIRS:
            clashes[i] = max(clashes[i], 1 + clashes[after + 1])
        after = i
    return [s + 2 * c for s, c in zip(sure, clashes)]


def cheapest_edits(letters: str, faults: str, start: int, goals: set[int], closing: bool) -> tuple[int, str]:
    """Cost and letters of the edits that lead from ``start`` to one of the ``goals``; of equally cheap ones the first.

    Messages are inserted behind the last one only when ``closing``.
    """
    n, least = len(letters), least_costs(letters, faults)
    failed: dict[tuple[int, int], int] = {}

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if i < n:
            yield "D", 3, i + 1, state
        if i < n or closing:
            yield "I", 2, i, NEXT_PAIR[state]
        if i < n and faults[i] not in (BLANK, DUPLICATE):
            extra = int(faults[i] == TRUNCATED)
            if (state, letters[i]) in KEEPS:
                yield "K", extra, i + 1, KEEPS[state, letters[i]]
            yield "R", 2 + extra, i + 1, NEXT_PAIR[state]

    bound = least[0]
    while True:
        above = sys.maxsize
        path, taken = [(0, start, bound, edits(0, start))], []
        while path:
            i, state, budget, left = path[-1]
            if i == n and state in goals:
                return bound - budget, "".join(taken)
            for letter, cost, j, then in left:
                rest = budget - cost
                need = max(least[j], failed.get((j, then), -1) + 1)
                if rest >= need:
                    path.append((j, then, rest, edits(j, then)))
                    taken.append(letter)
                    break
                above = min(above, bound + need - rest)
            else:
                failed[i, state] = max(budget, failed.get((i, state), -1))
                path.pop()
                if taken:
                    taken.pop()
        bound = above


def solve_piece(letters: str, faults: str, first: bool, last: bool) -> list[tuple[int, int, int, str]]:
    """State before, state after, cost and edits for every way through a piece of a conversation."""
    found = []
    for start in [NOTHING] if first else [NOTHING, SYSTEM, USER, ASSISTANT]:
        if last:
            found.append((start, ASSISTANT, *cheapest_edits(letters, faults, start, {NOTHING, ASSISTANT}, True)))
            continue
        found += [(start, goal, *cheapest_edits(letters, faults, start, {goal}, False)) for goal in (USER, ASSISTANT)]
        if start in (NOTHING, SYSTEM):
            found.append((start, start, 3 * len(letters), "D" * len(letters)))
        if start == NOTHING:  # keep one system message and nothing else
            kept = [(int(f == TRUNCATED), "D" * i + "K" + "D" * (len(letters) - i - 1))
                    for i, (c, f) in enumerate(zip(letters, faults)) if c == "s" and f not in (BLANK, DUPLICATE)]
            found += [(start, SYSTEM, 3 * (len(letters) - 1) + extra, e) for extra, e in sorted(kept)[:1]]
    return found


def choose_ways(pieces: list[list[dict]]) -> list[int]:
    """For each piece of a conversation the index of its way in the cheapest repair; of equally cheap ones the first."""
    rest, costs = [{s: 0 for s in range(4)}], []
    for ways in reversed(pieces):
        totals = [w["cost"] + rest[-1].get(w["after"], float("inf")) for w in ways]
        costs.append(totals)
        rest.append({s: min(t for t, w in zip(totals, ways) if w["before"] == s) for s in {w["before"] for w in ways}})
    state, chosen = NOTHING, []
    for ways, totals in zip(pieces, reversed(costs)):
        chosen.append(min((t, w["place"], i) for i, (t, w) in enumerate(zip(totals, ways)) if w["before"] == state)[2])
        state = ways[chosen[-1]]["after"]
    return chosen


def _keyed(messages: DataFrame, columns: list[str]) -> DataFrame:
    """Conversation ``c``, position ``t``, ``role`` and ``text`` of each message, and short keys that order and tell apart the texts."""
    conversation, position, role, text = columns
    return messages.select(
        column(conversation).alias("c"), column(position).alias("t"),
        *[F.coalesce(column(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    ).withColumns({"head": F.left("text", F.lit(32)), "digest": F.unhex(F.sha2("text", 256))})


def _marked(keyed: DataFrame) -> DataFrame:
    """Messages in order: ``c``, ``t``, ``position`` and ``size``, with the letters of role and fault. Texts stay behind."""
    flaw = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
            .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    placed = with_positions(keyed.select("c", "t", "role", "head", "digest", flaw.alias("flaw")), ["c"], ORDER).checkpoint()
    firsts = (placed.where(F.col("flaw") != BLANK).groupBy("c", "role", "digest").agg(F.min("position").alias("_first"))
              .select(F.col("c").alias("_c"), "_first"))
    fault = F.when((F.col("flaw") != BLANK) & F.col("_first").isNull(), DUPLICATE).otherwise(F.col("flaw"))
    letter = F.when(F.col("role") == "", F.lit(" ")).otherwise(F.substring("role", 1, 1))
    return placed.join(firsts, F.col("c").eqNullSafe(F.col("_c")) & (F.col("position") == F.col("_first")), "left").select(
        "c", "t", "position", "size", letter.alias("letter"), fault.alias("fault"))


WAYS = "array<struct<before: int, after: int, cost: bigint, place: int>>"


def _solve(marked: DataFrame, piece: int) -> DataFrame:
    """One row per piece of a conversation: its counts, its ``ways`` and the ``edits`` of each."""
    places = F.sort_array(F.collect_list(F.struct("position", "letter", "fault")))
    pieces = marked.groupBy("c", "size", F.floor(F.col("position") / piece).alias("piece")).agg(places.alias("m")).select(
        "c", "size", "piece", *[F.array_join(F.col(f"m.{n}"), "").alias(n) for n in ("letter", "fault")])
    kind = marked.schema["c"].dataType.simpleString()
    way = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("place", pa.int32())]))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways, edits, illegal = [], [], []
            for size, number, letters, faults in zip(*[batch.column(i).to_pylist() for i in range(1, 5)]):
                found = solve_piece(letters, faults, number == 0, (number + 1) * piece >= size)
                order = {e: i for i, e in enumerate(sorted({w[3] for w in found}))}
                ways.append([{"before": b, "after": a, "cost": c, "place": order[e]} for b, a, c, e in found])
                edits.append([w[3] for w in found])
                illegal.append(sum(a + b not in LEGAL_PAIRS for a, b in zip(letters, letters[1:])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(illegal, pa.int64()), pa.array(ways, way), pa.array(edits, pa.list_(pa.string()))],
                names=[*batch.schema.names, "illegal", "ways", "edits"])

    return pieces.mapInArrow(solve, f"c {kind}, size bigint, piece bigint, letter string, fault string, illegal bigint, "
                                    f"ways {WAYS}, edits array<string>").checkpoint()


def _choose(solved: DataFrame, piece: int) -> DataFrame:
    """The pieces with the state ``before`` them, the ``cost`` and the ``audit`` (the edits) of the repair."""
    chosen = F.col("ways")[F.col("way")]
    columns = [c for c in solved.columns if c not in ("ways", "edits")]
    result = [*columns, chosen["before"].alias("before"), chosen["cost"].alias("cost"), F.col("edits")[F.col("way")].alias("audit")]
    short = solved.where(F.col("size") <= piece).withColumn("way", F.lit(0)).select(*result)
    parts = solved.where(F.col("size") > piece)
    kind = solved.schema["c"].dataType.simpleString()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ways = choose_ways([p["ways"] for p in batch.column(1)[i].as_py()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[i].as_py()] * len(ways), batch.schema.field(0).type),
                     pa.array(range(len(ways)), pa.int64()), pa.array(ways, pa.int32())], names=["_c", "_piece", "way"])

    ways = (parts.groupBy("c").agg(F.sort_array(F.collect_list(F.struct("piece", "ways"))).alias("pieces"))
            .mapInArrow(choose, f"_c {kind}, _piece bigint, way int"))
    return short.unionByName(parts.join(ways, F.col("c").eqNullSafe(F.col("_c")) & (F.col("piece") == F.col("_piece"))).select(*result))


def _rewrite(ordered: DataFrame, piece: int) -> DataFrame:
    """The repaired messages in order: ``c``, ``place``, ``role`` and ``text``.

    ``ordered`` has the messages of each ``c`` and ``piece`` in order within one partition, after a row that holds their
    edits as ``text`` and the state before them as ``role``. They are read a batch at a time.
    """
    kind = ordered.schema["c"].dataType.simpleString()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, owner, place, letters, at, closing = NOTHING, None, 0, "", 0, 0
        for batch in batches:
            out: list[tuple] = []

            def insert() -> None:
                nonlocal state, place
                state, place = NEXT_PAIR[state], place + 1
                out.append((owner, place, "user" if state == USER else "assistant", ""))

            for c, number, edits, role, text in zip(*[col.to_pylist() for col in batch.columns]):
                if edits:
                    owner, place, state, letters, at = c, number * piece * 4, int(role), text, 0
                    closing = len(letters.rstrip("I"))  # what is inserted from here on follows the last message
                    continue
                while letters[at] == "I":
                    insert()
                    at += 1
                edit, at = letters[at], at + 1
                if edit != "D":
                    state = KEEPS[state, role[:1]] if edit == "K" else NEXT_PAIR[state]
                    place += 1
                    out.append((c, place, role if edit == "K" else "user" if state == USER else "assistant", text))
                if at == closing:
                    for _ in letters[at:]:
                        insert()
            columns = list(zip(*out)) or [[]] * 4
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, types)], names=["c", "place", "role", "text"])

    return ordered.select("c", "piece", "edits", "role", "text").mapInArrow(walk, f"c {kind}, place bigint, role string, text string")


def _text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 digest of each conversation's ``role:text`` lines. Its messages must follow each other in one partition."""
    kind = repaired.schema["c"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(batch_type: pa.DataType, done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch_type), pa.array([d for _, d in done], pa.string())],
                                              names=["_c", "repaired_sha256"])

        owner, lines, batch_type = None, None, None
        for batch in batches:
            done, batch_type = [], batch.schema.field(0).type
            for c, role, text in zip(*[batch.column(n).to_pylist() for n in ("c", "role", "text")]):
                if lines is None or c != owner:
                    if lines is not None:
                        done.append((owner, lines.hexdigest()))
                    owner, lines = c, sha256()
                else:
                    lines.update(b"\n")
                lines.update(f"{role}:{text}".encode())
            yield result(batch_type, done)
        if lines is not None:
            yield result(batch_type, [(owner, lines.hexdigest())])

    return repaired.mapInArrow(digest, f"_c {kind}, repaired_sha256 string")


def plan_repairs(messages: DataFrame, conversation: str = "conv_id", position: str = "turn", role: str = "role",
                 text: str = "text", piece: int = PIECE) -> DataFrame:
    """The cheapest edits of every conversation, one row per piece, for the two functions below."""
    ensure_checkpoint_dir(messages.sparkSession)
    marked = _marked(_keyed(messages, [conversation, position, role, text])).checkpoint()
    gaps = marked.groupBy(F.col("c").alias("_c")).agg((F.max("t") - F.min("t") + 1 - F.countDistinct("t")).cast("bigint").alias("gaps"))
    return _choose(_solve(marked, piece), piece).join(gaps, F.col("c").eqNullSafe(F.col("_c"))).drop("_c").checkpoint()


def repaired_messages(messages: DataFrame, plan: DataFrame, conversation: str = "conv_id", position: str = "turn",
                      role: str = "role", text: str = "text", piece: int = PIECE) -> DataFrame:
    """The messages after the edits of ``plan``, with ``place`` to order them. Long conversations are spread by their pieces."""
    placed = with_positions(_keyed(messages, [conversation, position, role, text]), ["c"], ORDER)
    rows = placed.select("c", F.floor(F.col("position") / piece).alias("piece"), F.lit(False).alias("edits"), "role", "text", "position")
    edits = plan.select("c", "piece", F.lit(True).alias("edits"), F.col("before").cast("string").alias("role"),
                        F.col("audit").alias("text"), F.lit(-1).cast("bigint").alias("position"))
    ordered = rows.unionByName(edits).repartition("c", "piece").sortWithinPartitions("c", "piece", "position")
    return _rewrite(ordered, piece).select(F.col("c").alias(conversation), "place", F.col("role").alias(role), F.col("text").alias(text))


def repair_report(messages: DataFrame, plan: DataFrame, conversation: str = "conv_id", position: str = "turn", role: str = "role",
                  text: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, its repair and a digest of the repaired text.

    Columns: the conversation, its ``gaps`` (missing positions between the first and the last one), the ``blank``,
    ``duplicate`` and ``truncated`` messages by their first fault, the ``illegal`` neighbours by role, the ``cost`` of
    the repair, its edits as ``audit``, and ``repaired_sha256`` of the ``role:text`` lines. ``conversations`` may name all those to
    report on, in a column of the same name: those without messages have zeros and empty texts.

    A digest is taken over the lines one after the other, so each conversation passes through one task. It is
    read in batches and never held as a whole.
    """
    order = Window.partitionBy("c").orderBy("piece")
    seam = F.concat(F.lag(F.right("letter", F.lit(1))).over(order), F.left("letter", F.lit(1)))
    count = {name: F.length("fault") - F.length(F.replace("fault", F.lit(letter), F.lit("")))
             for name, letter in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
    report = plan.withColumn("seam", F.coalesce((~seam.isin(*LEGAL_PAIRS)).cast("bigint"), F.lit(0))).groupBy("c").agg(
        F.max("gaps").alias("gaps"), *[F.sum(n).alias(name) for name, n in count.items()],
        F.sum(F.col("illegal") + F.col("seam")).alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("piece", "audit")))["audit"], "").alias("audit")).checkpoint()

    rows = _keyed(messages, [conversation, position, role, text]).withColumn("edits", F.lit(False))
    edits = report.select("c", F.lit(str(NOTHING)).alias("role"), F.col("audit").alias("text"), F.lit(True).alias("edits"))
    ordered = (rows.unionByName(edits, allowMissingColumns=True).withColumn("piece", F.lit(0).cast("bigint"))
               .repartition("c").sortWithinPartitions("c", F.desc("edits"), *ORDER))
    report = report.join(_text_digests(_rewrite(ordered, 0)), F.col("c").eqNullSafe(F.col("_c")), "left").drop("_c")
    if conversations is not None:
        names = conversations.select(column(conversation).alias("_c")).distinct()
        report = names.join(report, F.col("_c").eqNullSafe(F.col("c")), "left").drop("c").withColumnRenamed("_c", "c")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select(
        F.col("c").alias(conversation), *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


ship_by_value(__name__)
