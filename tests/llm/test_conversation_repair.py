"""Conversation repair against a plain shortest-path search. All messages here are made up."""

import hashlib
import heapq
import random
import re

import pytest

from shopstream.llm.conversation_repair import cheapest_edits, plan_repairs, repair_report, repaired_messages

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"
AFTER = {0: 2, 1: 2, 2: 3, 3: 2}
KEEP = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(letters, faults):
    """Cost and edits by Dijkstra's algorithm over (cost, edits)."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(letters) and state in (0, 3):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        heapq.heappush(heap, (cost + 2, edits + "I", i, AFTER[state]))
        if i < len(letters):
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, state))
            if faults[i] not in "bd":
                extra = int(faults[i] == "t")
                heapq.heappush(heap, (cost + extra + 2, edits + "R", i + 1, AFTER[state]))
                if (state, letters[i]) in KEEP:
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, KEEP[state, letters[i]]))


def expected(rows):
    """The report's row for messages (turn, role, text)."""
    rows = sorted([(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows],
                  key=lambda m: (m[0] is not None, m[0] or 0, m[1].encode(), m[2].encode()))
    seen, faults = set(), ""
    for _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults += "b" if not words else "d" if (role, text) in seen else "-" if words[-1] in ".!?" else "t"
        seen.add((role, text))
    letters = "".join(r[:1] or " " for _, r, _ in rows)
    cost, audit = cheapest(letters, faults)
    lines, state, left = [], 0, iter(rows)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            state = KEEP[state, role[:1]] if edit == "K" else AFTER[state]
            lines.append(f"{role if edit == 'K' else {2: 'user', 3: 'assistant'}[state]}:{text}")
    turns = {t for t, _, _ in rows if t is not None}
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in "bdt"],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])), cost, audit), lines


def test_search_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(1)
    for _ in range(1500):
        n = rng.randrange(9)
        letters, faults = ("".join(rng.choices(of, k=n)) for of in ("uuaasx", "----tbd"))
        assert cheapest_edits(letters, faults, 0, {0, 3}, True) == cheapest(letters, faults), (letters, faults)


def test_search_copes_with_long_conversations():
    rng = random.Random(2)
    letters, faults = "".join(rng.choices("ua", k=1000)), "".join(rng.choices("-----tbd", k=1000))
    assert cheapest_edits(letters, faults, 0, {0, 3}, True) == cheapest(letters, faults)


@pytest.mark.parametrize("piece", [1000, 3, 1])
def test_reports_and_messages_equal_the_plain_search(spark, piece):
    rng = random.Random(3)
    rows = [(1, None, None, None), (2, 0, "user", ""), (3, 5, "", "Odd role."), (4, 0, "system", "Rules."), (None, 1, "user", "No conversation"),
            (None, 2, "assistant", "Sure. \n"), (5, 1, "user", "long " * 50_000), (5, 2, "assistant", "Yes!"), (5, 2, "assistant", "Yes!")]
    for conv in range(10, 50):
        rows += [(conv, rng.choice([None, *range(12)]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None]),
                  rng.choice(["Hello.", "Who?", "and then", "ß", " \t", None, "Bye!"])) for _ in range(rng.randrange(1, 14))]
    messages = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    plan = plan_repairs(messages, piece=piece)
    ids = messages.select("conv_id").union(spark.createDataFrame([(99,)], "conv_id bigint"))
    got = {r[0]: tuple(r)[1:] for r in repair_report(messages, plan, conversations=ids).collect()}
    want = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}} | {99: ((0,) * 6 + ("",), [])}
    assert got == {c: (*row, hashlib.sha256("\n".join(lines).encode()).hexdigest()) for c, (row, lines) in want.items()}
    texts = {}
    for r in repaired_messages(messages, plan, piece=piece).orderBy("conv_id", "place").collect():
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts == {c: lines for c, (_, lines) in want.items() if lines}


def test_empty_table(spark):
    messages = spark.createDataFrame([], SCHEMA)
    plan = plan_repairs(messages)
    assert repair_report(messages, plan).collect() == [] == repaired_messages(messages, plan).collect()
