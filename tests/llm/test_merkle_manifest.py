"""Hash trees against a plain build of the whole tree. All records here are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopstream.llm.merkle_manifest import manifest, record_digest


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return joined(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def grow(nodes, arity):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i:i + arity]) for i in range(0, len(levels[-1]), arity)])
    return levels


def way(levels, i, arity):
    for level in levels[:-1]:
        start = i // arity * arity
        yield level[start:i], level[i + 1:start + arity]
        i //= arity


def plain(rows, arity):
    """(id, leaf, subroot, root, proof, version root) of each (id, source, text, new text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted([(r[0] is not None, r[0] or 0, leaf(*r[:3]), leaf(*r[:2], r[3]), r[0]) for r in rows if r[1] == s]) for s in sources}
    trees = {s: grow([r[2] for r in group], arity) for s, group in groups.items()}
    top = grow([trees[s][-1][0] for s in sources], arity)
    for k, s in enumerate(sources):
        for i, (_, _, own, node, key) in enumerate(groups[s]):
            path = [*way(trees[s], i, arity), *way(top, k, arity)]
            for left, right in path:
                node = joined(*left, node, *right)
            yield key, own, trees[s][-1][0], top[-1][0], joined(*[n for pair in path for side in pair for n in side]), node


@pytest.mark.parametrize("arity, levels", [(16, 3), (2, 1), (3, 2)])
def test_every_record_equals_the_plain_tree(spark, arity, levels):
    # One source holds most records; ids repeat, and so do whole records.
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", f"Text {i}", f"text {i}" if i % 5 == 0 else f"Text {i}") for i in range(60)]
    rows += [(7, "hot", "Other", "Other"), (7, "hot", "Other", "other"), (None, None, None, None), (1, "é", "x" * 300_000, "y"), (2, "", "", "")]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows],
                                  "id bigint, source string, text string, new string, root string, position string")
    digests = [record_digest([F.col("id"), F.col("source"), F.col(c)]) for c in ("text", "new")]
    got = manifest(table, "source", "id", *digests, arity=arity, levels=levels)
    columns = ["id", "leaf", "subroot", "root", "proof_sha256", "version_root"]
    found = sorted([tuple(r) for r in got.select(columns).collect()], key=repr)
    # The two equal records have one digest; which of their versions stands first is open.
    same = [r for r in found if r[0] == 7 and found.count(r) == 1 and sum(f[1] == r[1] for f in found) == 2]
    want = sorted(plain(rows, arity), key=repr)
    assert [r for r in found if r not in same] == [r for r in want if r[1] not in {s[1] for s in same}] and len(found) == len(want)


def test_a_version_copies_one_node_per_level_and_shares_the_rest(spark):
    table = spark.range(40).select("id", F.lit("s").alias("source"), (F.col("id") == 21).alias("new"))
    digests = [record_digest([F.col("id")]), record_digest([F.col("id"), F.when(F.col("new"), "changed").otherwise("")])]
    changed = F.when(F.col("new"), digests[1]).otherwise(digests[0])
    rows = {r["id"]: r for r in manifest(table, "source", "id", digests[0], changed, arity=4, levels=1).collect()}
    assert all((r["version_root"] == r["root"]) == (i != 21) for i, r in rows.items())
    assert len(rows[21]["copied_nodes"]) == 3 and not set(rows[21]["copied_nodes"]) & set(rows[20]["copied_nodes"])
    assert rows[20]["copied_nodes"] == rows[22]["copied_nodes"]


def test_empty_table_and_single_record(spark):
    table = spark.createDataFrame([(1, None)], "id bigint, source string")
    digest = record_digest([F.col("id"), F.col("source")])
    assert manifest(table.where("id > 1"), "source", "id", digest, digest).collect() == []
    (row,) = manifest(table, "source", "id", digest, digest).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["version_root"] == leaf(1, None) and row["copied_nodes"] == []
    assert row["proof_sha256"] == joined()
