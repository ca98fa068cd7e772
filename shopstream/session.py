"""Session helpers: building a session and locating shared working folders."""

from __future__ import annotations

import os
import sys
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library relies on. Timestamps are instants and all
# bucketing is done on epoch micros, so results do not depend on the session
# time zone; UTC only keeps printed values readable.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Lineage cuts written with checkpoint() are deleted once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Settings for cluster runs over very large topic tables (hundreds of TB).
# AQE sizes each shuffle from its real output: start from many partitions and
# coalesce to about 256 MB each, split skewed join partitions, and read files
# in 256 MB splits. Streaming state lives in RocksDB so state larger than
# executor memory spills to local disk and is checkpointed incrementally.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shopstream",
                  conf: dict[str, str] | None = None, large_scale: bool = False) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied.

    ``large_scale`` adds ``LARGE_SCALE_CONF``; explicit ``conf`` entries win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**DEFAULT_CONF, **(LARGE_SCALE_CONF if large_scale else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stream sinks and lineage cuts live below it, so it
    must be a folder every executor can reach (HDFS, S3, a shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with --conf spark.checkpoint.dir=hdfs:///shop/ckpt)")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext`` use the configured checkpoint folder for ``checkpoint()``."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', also for URIs such as s3a:// or hdfs://."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def local_path(path: str) -> str:
    """Strip a file: scheme so a local path can be used with os functions."""
    return path[len("file:"):] if path.startswith("file:") else path


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to Python workers.

    Workers then need only PySpark, pandas and pyarrow installed, not this
    library, which keeps jobs runnable with a plain ``spark-submit --py-files``
    or none at all.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
