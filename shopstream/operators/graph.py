"""Connected components of a bipartite node-attribute graph, to a fixed point.

Nodes (for example users) are linked when they share an attribute value (for
example an IP address). Each node starts labelled with its own id; every round
spreads the smallest label through the attribute values (node -> value -> node)
and then lets every node adopt the label of its label ("pointer jumping"),
which shortens long chains. Rounds repeat until no label changes, so the
result is exact: every node ends with the smallest id of its component.

All steps are joins and hash aggregates with map-side partial minimums, so a
value shared by a huge number of nodes is reduced before its shuffle. Labels only
ever get smaller, so the rounds end by themselves. Each round writes its two steps
to the shared checkpoint folder, which keeps the lineage short and lets the
self-join of the second step read what the first one computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, node: str, attribute: str) -> DataFrame:
    """Map every node of ``edges(node, attribute)`` to ``component`` (smallest node id)."""
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(node).alias("n"), F.col(attribute).alias("a")).distinct().checkpoint()
    labels = e.groupBy("n").agg(F.min("n").alias("label"))
    while True:
        per_value = e.join(labels, "n").groupBy("a").agg(F.min("label").alias("label"))
        spread = e.join(per_value, "a").groupBy("n").agg(F.min("label").alias("label")).checkpoint()
        of_label = spread.select(F.col("n").alias("label"), F.col("label").alias("further"))
        labels = spread.join(of_label, "label", "left").select("n", F.least("label", "further").alias("label")).checkpoint()
        if _settled(e, labels):
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def _settled(edges: DataFrame, labels: DataFrame) -> bool:
    """Whether no attribute value joins two labels any more."""
    per_value = edges.join(labels, "n").groupBy("a").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return per_value.where(F.col("low") < F.col("high")).isEmpty()
