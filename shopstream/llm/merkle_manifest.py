"""Hash trees over records, kept as blocks, with a new version of the tree for every changed record.

The records of each tree, in order, are its leaves; every ``ARITY`` neighbouring nodes become the SHA-256
digest of their digests until one is left, the tree's root. The roots of all trees are the leaves of one
more tree, whose root stands for the whole table.

The nodes are stored in aligned blocks of ``ARITY ** levels`` leaves. A block is built in one task, its top
is a leaf of the blocks above it, and so on. Trees of any size thus spread over many tasks, and the blocks
shrink 4,096-fold with every round.

The tree is persistent: a changed record does not alter it. Its version copies the ancestors of its leaf, one
per level, and shares all other nodes. Within a block the copies are made from the block's own nodes;
above it from the runs of nodes on the way to the root, which each block gets once. No task therefore meets
the versions of other blocks, and the blocks at the top are not rebuilt for each of them.

Records without an order value come first, those that tie are ordered by their digests, and repeated records
are leaves of their own. A null tree is a tree, and the first one. An empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.arrow import column
from shopstream.llm.positions import with_positions
from shopstream.session import ensure_checkpoint_dir, ship_by_value

ARITY = 16
LEVELS = 3
SIZE = 32  # bytes of a digest


def record_digest(fields: list[Column]) -> Column:
    """SHA-256 digest, as bytes, of the fields' texts, each after its length in bytes; ``-`` stands for null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def parent(run: bytes) -> bytes:
    """Digest of a run of nodes, whose digests are hashed as hexadecimal text."""
    return sha256(run.hex().encode()).digest()


def build(leaves: bytes, arity: int, levels: int, alone: bool) -> list[bytes]:
    """The levels of a block, leaves first. A block that is a whole tree ends with its root."""
    tree = [leaves]
    while len(tree) <= levels and not (alone and len(tree[-1]) == SIZE):
        below, step = tree[-1], arity * SIZE
        tree.append(b"".join([parent(below[i:i + step]) for i in range(0, len(below), step)]))
    return tree


def way_up(tree: list[bytes], leaf: int, arity: int) -> tuple[list[int], list[bytes]]:
    """For each level below the top: the place of the leaf's ancestor in its run, and the run."""
    places, runs = [], []
    for level in tree[:-1]:
        start = leaf // arity * arity
        places.append(leaf - start)
        runs.append(level[start * SIZE:(start + arity) * SIZE])
        leaf //= arity
    return places, runs


def copy_path(node: bytes, places: list[int], runs: list[bytes]) -> list[bytes]:
    """The new ancestors of a changed node, lowest first; the other nodes of each run are shared."""
    copies = []
    for place, run in zip(places, runs):
        node = parent(run[:place * SIZE] + node + run[(place + 1) * SIZE:])
        copies.append(node)
    return copies


def siblings(places: list[int], runs: list[bytes]) -> str:
    return "".join([run[:place * SIZE].hex() + run[(place + 1) * SIZE:].hex() for place, run in zip(places, runs)])


def _gather(nodes: DataFrame, span: int) -> DataFrame:
    """One row per block of at most ``span`` nodes."""
    block = F.floor(F.col("position") / span).alias("block")
    inner = [c for c in nodes.columns if c not in ("tree", "size")]
    return nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(F.struct(*inner))).alias("nodes"))


def _digests(nodes: pa.ListScalar) -> bytes:
    return b"".join(nodes.values.field("digest").to_pylist())


def _grow(nodes: DataFrame, arity: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees, lowest round first, and the root of each tree."""
    span = arity ** levels

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_pylist()
            found = [build(_digests(n), arity, levels, s <= span)[-1] for n, s in zip(batch.column("nodes"), sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("block"), pa.array([-(-s // span) for s in sizes], pa.int64()),
                 pa.array(found, pa.binary())], names=["tree", "position", "size", "digest"])

    rounds, roots = [], []
    while True:
        rounds.append(_gather(nodes, span).checkpoint())
        above = rounds[-1].mapInArrow(tops, "tree string, position bigint, size bigint, digest binary").checkpoint()
        roots.append(above.where("size = 1").select("tree", "digest"))
        nodes = above.where("size > 1")
        if nodes.isEmpty():
            return rounds, reduce(DataFrame.unionByName, roots)


def _hand_down(blocks: DataFrame, arity: int, levels: int) -> DataFrame:
    """The way to the root from each leaf of ``blocks`` that have their own: its ``tree``, ``position``, ``places`` and ``runs``."""
    span = arity ** levels

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                name, size, block, places, runs = [batch.column(c)[i].as_py() for c in ("tree", "size", "block", "places", "runs")]
                tree = build(_digests(batch.column("nodes")[i]), arity, levels, size <= span)
                count = len(tree[0]) // SIZE
                found = [way_up(tree, leaf, arity) for leaf in range(count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * count, pa.string()), pa.array(range(block * span, block * span + count), pa.int64()),
                     pa.array([p + places for p, _ in found], pa.list_(pa.int32())),
                     pa.array([r + runs for _, r in found], pa.list_(pa.binary()))],
                    names=["tree", "position", "places", "runs"])

    return blocks.mapInArrow(ways, "tree string, position bigint, places array<int>, runs array<binary>").checkpoint()


def _ways(rounds: list[DataFrame], roots: DataFrame, arity: int, levels: int) -> DataFrame:
    """The lowest blocks with the ``places`` and ``runs`` on the way from each one's top to the table's root.

    ``roots`` has the digest of each tree's root, here ``subroot``, and the way on from there.
    """
    span, above = arity ** levels, None
    roots = roots.withColumnRenamed("tree", "_tree")
    same_tree = F.col("tree").eqNullSafe(F.col("_tree"))
    for blocks in reversed(rounds):
        found = blocks.where(F.col("size") <= span).join(roots, same_tree).drop("_tree")
        if above is not None:
            parts = blocks.where(F.col("size") > span).join(above.withColumnRenamed("tree", "_tree"),
                                                            same_tree & (F.col("block") == F.col("position")))
            found = found.unionByName(parts.drop("_tree", "position").join(roots.select("_tree", "subroot"), same_tree).drop("_tree"))
        if blocks is not rounds[0]:
            above = _hand_down(found, arity, levels)
    return found


def manifest(records: DataFrame, tree: str, order: str, digest: Column, version: Column,
             arity: int = ARITY, levels: int = LEVELS) -> DataFrame:
    """One row per record with its place in the hash trees, and the version of the table in which it is changed.

    ``digest`` is the record's own digest and ``version`` that of its changed form (see ``record_digest``); for an
    unchanged record both are equal, and so are the nodes copied for it. Returns the ``order`` column, and as
    hexadecimal text the record's ``leaf``, the ``subroot`` of its tree, the table's ``root``, ``proof_sha256`` (digest
    of the siblings on the way to the root), the ``copied_nodes`` of its version from the lowest to the root, and
    ``version_root``. Other columns of ``records`` are not read.
    """
    ensure_checkpoint_dir(records.sparkSession)
    leaves = records.select(column(tree).cast("string").alias("tree"), column(order).alias("record"), digest.alias("digest"),
                            version.alias("version")).checkpoint()
    rounds, subroots = _grow(with_positions(leaves, ["tree"], ["record", "digest"]), arity, levels)

    # The roots of the trees are the leaves of one more tree, which has no name.
    named = with_positions(subroots.select(F.lit("").alias("_tree"), "tree", "digest"), ["_tree"], ["tree"]).checkpoint()
    upper, top = _grow(named.select(F.col("_tree").alias("tree"), "position", "size", "digest"), arity, levels)
    start = top.select("tree", F.col("digest").alias("subroot"), F.array().cast("array<int>").alias("places"),
                       F.array().cast("array<binary>").alias("runs"))
    ways = _hand_down(_ways(upper, start, arity, levels), arity, levels).drop("tree")
    roots = named.join(ways, "position").select("tree", F.col("digest").alias("subroot"), "places", "runs")
    blocks = _ways(rounds, roots, arity, levels)
    root = top.first()
    root_text = root["digest"].hex() if root else ""
    span, kind = arity ** levels, leaves.schema["record"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size, places, runs, subroot = [batch.column(c)[i].as_py() for c in ("size", "places", "runs", "subroot")]
                nodes = batch.column("nodes")[i].values
                digests, versions = nodes.field("digest").to_pylist(), nodes.field("version").to_pylist()
                tree, shared = build(b"".join(digests), arity, levels, size <= span), siblings(places, runs)
                proofs, copies = [], []
                for leaf, changed in enumerate(versions):
                    own_places, own_runs = way_up(tree, leaf, arity)
                    proofs.append(sha256((siblings(own_places, own_runs) + shared).encode()).hexdigest())
                    copies.append([n.hex() for n in copy_path(changed, own_places + places, own_runs + runs)])
                texts = [[d.hex() for d in digests], [subroot.hex()] * len(digests), [root_text] * len(digests), proofs,
                         [c[-1] if c else v.hex() for c, v in zip(copies, versions)]]
                yield pa.RecordBatch.from_arrays(
                    [nodes.field("record"), *[pa.array(t, pa.string()) for t in texts], pa.array(copies, pa.list_(pa.string()))],
                    names=["record", "leaf", "subroot", "root", "proof_sha256", "version_root", "copied_nodes"])

    return blocks.mapInArrow(judge, f"record {kind}, leaf string, subroot string, root string, proof_sha256 string, "
                                    "version_root string, copied_nodes array<string>").withColumnRenamed("record", order)


ship_by_value(__name__)
