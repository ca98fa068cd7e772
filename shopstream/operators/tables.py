"""Changelog tables: latest value per key, validity history, compaction.

A changelog topic holds keyed records; a record whose value is null (all value
columns null) is a tombstone that deletes its key. The current table keeps, per
key, the record with the highest offset, and drops the key when that record is
a tombstone. Tombstones are dropped only after the latest record is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.timebuckets import MICROS_PER_HOUR
from shopstream.operators.prefix import bucketed_running


def latest_by_key(df: DataFrame, key: str = "record_key",
                  order: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (default: offset, partition).

    Runs as a hash aggregate with ``max_by`` over a struct, so the map side
    keeps one row per key and input split before the shuffle; a hot key costs
    one row per split, not one row per record. Copies of a record are harmless.
    """
    order = order or ["record_offset", "topic_partition"]
    cols = [c for c in df.columns if c != key]
    latest = F.max_by(F.struct(*cols), F.struct(*order)).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, "_latest.*")


def current_rows(df: DataFrame, id_col: str, key: str = "record_key") -> DataFrame:
    """Latest record per key, without keys whose latest record is a tombstone."""
    return latest_by_key(df, key).where(F.col(id_col).isNotNull())


def compact_changelog(df: DataFrame, as_of: Column, retention_seconds: int,
                      key: str = "record_key") -> DataFrame:
    """Last record per key (tombstones included) no older than ``as_of - retention``."""
    latest = latest_by_key(df, key)
    # Epoch arithmetic: interval arithmetic on timestamps follows the session
    # time zone's daylight-saving changes, which would move a 24 h cut-off.
    cutoff = F.timestamp_micros(F.unix_micros(as_of) - F.lit(retention_seconds * 1_000_000))
    return latest.where(F.col("record_ts") >= cutoff)


def with_version_in_force(rows: DataFrame, key: str, at: str, changes: DataFrame, fields: list[Column]) -> DataFrame:
    """``rows`` with the ``fields`` of their key's version at time ``at`` as the struct ``version``.

    That is the record of ``changes`` with the same key and the greatest record_ts not after ``at`` (ties: highest
    offset); null if there is none. Rows and changes of a key form one time line, split by hour, along which the last
    version is carried, so a popular key is spread over many tasks.
    """
    marks = changes.select(F.col("record_key").alias("_key"), F.col("record_ts").alias("_at"), F.lit(0).alias("_kind"),
                           F.struct("record_ts", "record_offset", *fields).alias("_version"))
    asked = rows.withColumns({"_key": F.col(key), "_at": F.col(at), "_kind": F.lit(1)})
    found = bucketed_running(marks.unionByName(asked, allowMissingColumns=True), ["_key"], F.floor(F.unix_micros("_at") / MICROS_PER_HOUR),
                             ["_at", "_kind"], {"version": F.col("_version")}, how="max")
    return found.where("_kind = 1").select(*rows.columns, "version")
