"""Running streams, the batch-folder sink, and tables that a stream keeps as snapshots and changes.

A kept table lies in two folders. Every micro-batch adds its changes to ``changes``; every ``SNAPSHOT_EVERY``
batches they are folded into the last one of ``snapshots``. A reader opens one snapshot and the few changes after
it, however long the stream has run. Nothing is replaced or deleted, so running readers are not disturbed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstream.session import join_path


SNAPSHOT_EVERY = 20


def run(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    With ``every`` (such as ``"1 minute"``) the stream keeps running instead and takes in new records at that
    interval until the returned query is stopped. Either way, a run with the same checkpoint resumes where
    the last one ended.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
    return None


def batch_folder(path: str, batch_id: int) -> str:
    return join_path(path, f"batch_id={batch_id}")


def batch_written(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a completed write (its ``_SUCCESS`` marker)."""
    try:
        spark.read.text(join_path(folder, "_SUCCESS"))
        return True
    except AnalysisException:
        return False


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to its own folder, once.

    A batch replayed after a failure finds the completed folder of its earlier
    attempt and leaves it as it is; nothing is ever deleted. A write that
    failed before completing left no committed files, so the replay appends
    into the same folder.
    """
    folder = batch_folder(path, batch_id)
    if batch_written(df.sparkSession, folder):
        return
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batch folders below ``path`` with their ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(join_path(path, "batch_id=*"))


def foreach_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so each micro-batch is computed once while it is written."""
    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            fn(df, batch_id)
        finally:
            df.unpersist()
    return run


def written_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches whose write below ``path`` completed, in order."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(join_path(path, "batch_id=*", "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def kept_folders(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """The folders that make up a kept table: its last snapshot and the changes after it, of batches ``before`` one."""
    snapshots, changes = [[b for b in written_batches(spark, join_path(path, kind)) if before is None or b < before]
                          for kind in ("snapshots", "changes")]
    last = snapshots[-1:]
    return ([batch_folder(join_path(path, "snapshots"), b) for b in last]
            + [batch_folder(join_path(path, "changes"), b) for b in changes if not last or b > last[0]])


def read_kept(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows of a kept table, not yet folded; empty when there are none."""
    folders = kept_folders(spark, path, before)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def keep(changes: DataFrame, path: str, batch_id: int, fold: Callable[[DataFrame], DataFrame],
         snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Add the changes of a batch to a kept table, and a snapshot when it is due.

    ``fold`` turns rows into the current ones; folding its result again with later rows must give the same.
    """
    write_batch(changes, join_path(path, "changes"), batch_id)
    if (batch_id + 1) % snapshot_every == 0:
        rows = changes.sparkSession.read.schema(changes.schema).parquet(*kept_folders(changes.sparkSession, path, batch_id + 1))
        write_batch(fold(rows), join_path(path, "snapshots"), batch_id)
