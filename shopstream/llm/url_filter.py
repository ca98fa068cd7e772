"""Allow or block URLs by rules on host and path, looked up in a sorted array of digests.

A rule is a host, a slash and the start of a path, such as ``example.net/en/``. It fits URLs of its host and of
all subdomains whose path starts with the rule's. Of several that fit, the longest text wins, of equally long
ones that with the longer host; a rule that is listed with both verdicts blocks. URLs that no rule fits are allowed.

All rules lie in one array of 64-bit digests, sorted by Spark and written to the shared checkpoint folder.
Spark hands the files to each executor, whose tasks map them into memory instead of loading them: all tasks
share one copy, and a list larger than memory still works. A batch of URLs is looked up by one binary
search over all its candidates, and the stored text behind each digest is compared, so two texts with the
same digest are never confused.

Each rule host is in the array too, with the lengths of its rules' paths. A URL thus costs one candidate per
part of its host, and more only where rules exist.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; the path
goes on up to ``?``, ``#`` or the end. A URL that is null or has no ``://`` has neither, and is allowed.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.arrow import column, small_batches, without
from shopstream.session import join_path, new_work_dir, ship_by_value

HOST_MARK = "//"  # starts the text of a host in the array; no rule starts so
PARTS = ("digests", "ends", "texts")
ROWS_PER_WRITE = 100_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; empty if it has none."""
    parts = [F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], string.ascii_uppercase, string.ascii_lowercase), parts[1]


def rule_entries(rules: DataFrame) -> DataFrame:
    """The texts of the array and what they stand for: rules with their verdict, hosts with the lengths of their paths."""
    text = F.col("rule")
    host = F.translate(F.substring_index(text, "/", 1), string.ascii_uppercase, string.ascii_lowercase)
    path = F.when(F.contains(text, F.lit("/")), F.expr("substring(rule, instr(rule, '/'))")).otherwise(F.lit("/"))
    parts = rules.select(host.alias("host"), path.alias("path"), "verdict").where("host != ''").groupBy("host", "path").agg(
        F.max("verdict").alias("verdict"))  # "block" sorts after "allow"
    hosts = parts.groupBy("host").agg(F.array_join(F.sort_array(F.collect_set(F.length("path"))), ",").alias("value"))
    return (parts.select(F.concat("host", "path").alias("text"), F.col("verdict").alias("value"))
            .unionByName(hosts.select(F.concat(F.lit(HOST_MARK), F.col("host")).alias("text"), "value")))


def write_digest_array(spark: SparkSession, entries: DataFrame) -> str:
    """Write ``text`` and ``value`` pairs as a sorted digest array, give it to all executors and return its name.

    The entries pass through the driver in order, a part at a time.
    """
    name, folder = f"rules-{uuid.uuid4().hex}", new_work_dir(spark, "url-rules")
    jvm = spark.sparkContext._jvm
    paths = [join_path(folder, f"{name}.{part}") for part in PARTS]
    target = jvm.org.apache.hadoop.fs.Path(paths[0])
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [store.create(jvm.org.apache.hadoop.fs.Path(p)) for p in paths]
    rows, end = entries.select(F.xxhash64("text"), "text", "value").sort(F.xxhash64("text"), "text").toLocalIterator(), 0
    while part := list(islice(rows, ROWS_PER_WRITE)):
        texts = [f"{text}\n{value}".encode() for _, text, value in part]
        ends = end + np.cumsum([len(t) for t in texts])
        end = int(ends[-1])
        for file, data in zip(files, (np.array([r[0] for r in part], np.int64).tobytes(), ends.astype(np.int64).tobytes(),
                                      b"".join(texts))):
            file.write(data)
    for file, path in zip(files, paths):
        file.close()
        spark.sparkContext.addFile(path)
    return name


class DigestArray:
    """Texts with a value each, found by a binary search over their digests in memory-mapped files."""

    def __init__(self, digests: np.ndarray, ends: np.ndarray, texts: np.ndarray):
        self.digests, self.ends, self.texts = digests, ends, texts

    @classmethod
    def open(cls, name: str) -> DigestArray:
        paths = [SparkFiles.get(f"{name}.{part}") for part in PARTS]
        kinds = (np.int64, np.int64, np.uint8)
        return cls(*[np.memmap(p, k, "r") if len(np.fromfile(p, np.uint8, 1)) else np.zeros(0, k) for p, k in zip(paths, kinds)])

    def find(self, texts: list[str]) -> list[str | None]:
        """The value of each text, null for those that are not in the array."""
        import xxhash

        wanted = np.fromiter((xxhash.xxh64_intdigest(t.encode(), 42) for t in texts), np.uint64, len(texts)).view(np.int64)
        found: list[str | None] = [None] * len(texts)
        first = np.searchsorted(self.digests, wanted)
        inside = np.flatnonzero(first < len(self.digests))
        for i in inside[self.digests[first[inside]] == wanted[inside]]:
            at = int(first[i])
            while found[i] is None and at < len(self.digests) and self.digests[at] == wanted[i]:
                start = int(self.ends[at - 1]) if at else 0
                text, value = self.texts[start:int(self.ends[at])].tobytes().decode().rsplit("\n", 1)
                if text == texts[i]:
                    found[i] = value
                at += 1
        return found


def judge(array: DigestArray, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str | None]]:
    """The winning rule and its verdict for each host and path."""
    names = {h: [h[i:] for i in range(len(h)) if i == 0 or h[i - 1] == "."] for h in set(hosts) if h}
    known = list({n for tails in names.values() for n in tails})
    lengths = {n: [int(x) for x in v.split(",")] for n, v in zip(known, array.find([HOST_MARK + n for n in known])) if v}
    owners, candidates = [], []
    for i, (host, path) in enumerate(zip(hosts, paths)):
        for name in names.get(host, ()):
            for length in lengths.get(name, ()):
                if length <= len(path):
                    owners.append(i)
                    candidates.append((name, name + path[:length]))
    best: dict[int, tuple] = {}
    for i, (name, rule), verdict in zip(owners, candidates, array.find([rule for _, rule in candidates])):
        if verdict:
            best[i] = max(best.get(i, (0,)), (len(rule), len(name), rule, verdict))
    return ([best[i][2] if i in best else None for i in range(len(hosts))],
            [best[i][3] if i in best else None for i in range(len(hosts))])


def apply_url_rules(pages: DataFrame, rules: DataFrame, url: str = "url", keep: list[str] | None = None,
                    default: str = "allow") -> DataFrame:
    """The ``keep`` columns of ``pages`` (all by default) with ``host``, ``path``, the winning ``rule`` and the ``verdict``.

    ``rules`` has columns ``rule`` and ``verdict`` (``allow`` or ``block``). New columns replace kept ones of the same name.
    """
    new = ["host", "path", "rule", "verdict"]
    keep = without(pages.columns if keep is None else keep, new)
    host, path = host_and_path(column(url))
    source = pages.select(*[column(c) for c in keep], host.alias("host"), path.alias("path"))
    name = write_digest_array(pages.sparkSession, rule_entries(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = DigestArray.open(name)
        for batch in small_batches(batches, 5000):
            kept = batch.columns
            found, verdicts = judge(array, kept[-2].to_pylist(), kept[-1].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(found, pa.string()), pa.array([v or default for v in verdicts], pa.string())],
                names=[*batch.schema.names, "rule", "verdict"])

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in source.schema.fields)
    return source.mapInArrow(run, f"{schema}, rule string, verdict string")


ship_by_value(__name__)
