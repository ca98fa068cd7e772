"""Rebuild conversations from messages that quote each other.

Quoted lines start with one ``>`` per level. The text of each line is normalised (lower case, letters
and digits only) and hashed. A quoted line belongs to the latest earlier message of the same conversation
that holds it unquoted. A message answers the one that most of its quotes of the
lowest linked level belong to; of equal ones the latest. Messages thus form reply trees, and their order
is by tree, then by distance from its first message, then by time, so that every reply follows what it
answers. The returned text has no quotes.

Everything is joins and aggregates over lines; no conversation is ever gathered in one place, so one that
holds most of the messages is spread like any other.

Messages with a null conversation or position, or without text, keep their row and stand alone. Messages
sharing conversation and position count as one sender's message in several rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir

QUOTE_MARKS = r"^(\s*>)+"
POSITIONS_PER_BUCKET = 256


def _level(line: Column) -> Column:
    """Number of quote marks in front of a line."""
    marks = F.regexp_extract(line, QUOTE_MARKS, 0)
    return F.length(marks) - F.length(F.translate(marks, ">", ""))


def quoted_lines(messages: DataFrame, conversation: str, position: str, text: str) -> DataFrame:
    """One row per line with words: ``c``, ``p``, quote ``level`` and ``hash`` of its normalised text."""
    line = F.col("line")
    return (messages.where(F.col(conversation).isNotNull() & F.col(position).isNotNull())
            .select(F.col(conversation).alias("c"), F.col(position).alias("p"), F.explode(F.split(text, "\n")).alias("line"))
            .select("c", "p", _level(line).alias("level"),
                    F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", "").alias("words"))
            .where(F.col("words") != "")
            .select("c", "p", "level", F.xxhash64("words").alias("hash")))


def latest_holders(quotes: DataFrame, lines: DataFrame) -> DataFrame:
    """``quotes`` with the latest earlier message that holds the line ``hash`` unquoted as ``source``.

    Positions are divided into buckets. Each bucket is searched on its own and hands its last holder on,
    so a line that recurs all over a long conversation is spread over many tasks.
    """
    bucket = F.floor(F.col("p") / POSITIONS_PER_BUCKET).alias("bucket")
    keys = quotes.select("c", "hash").distinct()
    holders = (lines.where("level = 0").select("c", "p", "hash").distinct().join(keys, ["c", "hash"], "left_semi")
               .select("c", "hash", bucket, "p", F.col("p").alias("held")))
    events = quotes.select("c", "hash", bucket, "p", "level", "n").unionByName(holders, allowMissingColumns=True)
    # A message does not answer itself: at one position quotes come before holders.
    inside = (Window.partitionBy("c", "hash", "bucket").orderBy("p", F.col("held").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("c", "hash").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("c", "hash", "bucket").agg(F.max("held").alias("held"))
               .select("c", "hash", "bucket", F.max("held").over(earlier).alias("carried")))
    return (events.withColumn("source", F.max("held").over(inside)).where("level is not null")
            .join(carried, ["c", "hash", "bucket"])
            .select("c", "p", "level", F.coalesce("source", "carried").alias("source"), "n"))


def reply_links(lines: DataFrame) -> DataFrame:
    """The message that each quoting message answers: ``c``, ``p`` and ``reply_to``."""
    ensure_checkpoint_dir(lines.sparkSession)
    originals = lines.where("level = 0").groupBy("c", "hash").agg(F.min("p").alias("first"), F.max("p").alias("last"))
    # Most lines are not held again after their quote; only the others have to be searched for.
    settled = F.col("last") < F.col("p")
    linked = (lines.where("level > 0").join(originals, ["c", "hash"]).where("first < p")
              .groupBy("c", "p", "level", F.when(settled, F.col("last")).alias("source"),
                       F.when(~settled, F.col("hash")).alias("hash"))
              .agg(F.count("*").alias("n")).checkpoint())
    recurring = linked.where("source is null")
    linked = linked.where("source is not null").drop("hash")
    if not recurring.isEmpty():
        linked = (linked.unionByName(latest_holders(recurring, lines))
                  .groupBy("c", "p", "level", "source").agg(F.sum("n").alias("n")))
    # Fewest marks first, then most lines, then the latest message.
    best = F.max_by("source", F.struct(-F.col("level"), F.col("n"), F.col("source")))
    return linked.groupBy("c", "p").agg(best.alias("reply_to"))


def reply_trees(links: DataFrame) -> DataFrame:
    """``c``, ``p``, ``reply_to``, the first message ``root`` of its tree and the ``depth`` below it.

    Each round doubles the distance that a message looks back, so long chains take few rounds.
    """
    ensure_checkpoint_dir(links.sparkSession)
    trees = links.select("c", "p", "reply_to", F.col("reply_to").alias("root"), F.lit(1).cast("long").alias("depth")).checkpoint()
    while True:
        above = trees.select("c", F.col("p").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = trees.join(above, ["c", "root"], "left")
        trees = joined.select("c", "p", "reply_to", F.coalesce("next", "root").alias("root"),
                              (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                              F.col("next").isNotNull().alias("moved")).checkpoint()
        if trees.where("moved").isEmpty():
            return trees.drop("moved")


def link_quotes(messages: DataFrame, conversation: str = "conv_id", position: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """Every message without quotes and its place in the conversation.

    Sorting by ``conversation``, ``root``, ``depth`` and ``position`` gives the reply order. Returns ``conversation``, ``root`` (position of the first message of the reply tree), ``depth``,
    ``position``, ``reply_to``, ``role``, ``content`` and ``formatted``, the message in chat markup.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    plain = messages.select(
        F.col(conversation).alias("c"), F.col(position).alias("p"), F.col(role).alias("r"),
        F.trim(F.array_join(F.filter(lines, lambda line: ~line.rlike(QUOTE_MARKS)), "\n")).alias("content"),
        F.exists(lines, lambda line: line.rlike(QUOTE_MARKS)).alias("quotes"))
    trees = reply_trees(reply_links(quoted_lines(messages, conversation, position, text)))
    # A message that quotes nobody starts a tree, whatever the others say, so its text stays where it is.
    first = plain.where("not quotes").select("*", *[F.lit(None).cast(trees.schema[c].dataType).alias(c)
                                                    for c in ("reply_to", "root", "depth")])
    replies = plain.where("quotes").join(trees, ["c", "p"], "left").select(first.columns)
    return first.unionByName(replies).select(
        F.col("c").alias(conversation), F.coalesce("root", "p").alias("root"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), F.col("p").alias(position), "reply_to",
        F.col("r").alias(role), "content",
        F.concat(F.lit("<|"), F.coalesce("r", F.lit("unknown")), F.lit("|>\n"), F.col("content"), F.lit("\n<|end|>"))
        .alias("formatted"))
