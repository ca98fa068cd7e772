"""Click ingest: reading, decoding, dead letters, routing and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.routing import ADMIN_USER, ROUTES, route_clicks
from shopstream.plans.inputs import clicks
from shopstream.schemas import CLICK_FIELDS
from shopstream.session import new_work_dir
from shopstream.sources import avro
from shopstream.sources.topics import distinct_records, read_table

RECORD_COLS = ["topic_partition", "record_offset", "record_ts", "record_key", "payload"]


def read_click_records(spark: SparkSession, base: str) -> DataFrame:
    """The raw click topic from its earliest offset, one row per record, bytes untouched."""
    return distinct_records(read_table(spark, base, "click_records").select(*RECORD_COLS))


def parse_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Records whose payload decodes, in the strict ten-field click schema."""
    return clicks(spark, base)


def dead_letter_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Records that do not decode, with key and payload bytes unchanged and a reason."""
    routed = route_clicks(read_table(spark, base, "click_records"))
    bad = routed.where(F.col("route") == "dead_letter").select(
        "record_key", "payload", "topic_partition", "record_offset", "record_ts", "reason")
    return distinct_records(bad)


def click_routing(spark: SparkSession, base: str, admin_user: str = ADMIN_USER) -> DataFrame:
    """Every record once with its route: filtered, erroneous (admin user) or dead_letter."""
    routed = route_clicks(read_table(spark, base, "click_records"), admin_user)
    return distinct_records(routed.select(
        "route", *CLICK_FIELDS, "record_key", "record_ts", "topic_partition", "record_offset"))


def write_click_routes(spark: SparkSession, base: str, out_dir: str,
                       admin_user: str = ADMIN_USER) -> dict[str, int]:
    """Route the click topic once and write each route to its own output.

    ``<out_dir>/filtered`` and ``<out_dir>/erroneous`` hold clicks in the
    click schema with their record key; ``<out_dir>/dead_letter`` holds key,
    payload bytes and reason; these folders must not exist yet. Returns the
    records per route, counted by an ``Observation`` while the outputs are
    written (no extra pass).
    """
    from pyspark.sql import Observation

    routed = distinct_records(route_clicks(read_table(spark, base, "click_records"), admin_user))
    observation = Observation("click_routes")
    observed = routed.observe(observation, *[F.sum(F.when(F.col("route") == r, 1).otherwise(0)).alias(r)
                                             for r in ROUTES]).persist()
    try:
        clicks_out = observed.where(F.col("route") != "dead_letter").select(
            "route", *CLICK_FIELDS, "record_key", "record_ts", "topic_partition", "record_offset")
        clicks_out.write.partitionBy("route").parquet(f"{out_dir}/clicks")
        (observed.where(F.col("route") == "dead_letter")
         .select("record_key", "payload", "topic_partition", "record_offset", "record_ts", "reason")
         .write.parquet(f"{out_dir}/dead_letter"))
        counts = observation.get
    finally:
        observed.unpersist()
    return {r: int(counts.get(r) or 0) for r in ROUTES}


def click_ingest_metrics(spark: SparkSession, base: str, admin_user: str = ADMIN_USER) -> DataFrame:
    """Records per route, with 0 for a route that no record takes."""
    routed = distinct_records(route_clicks(read_table(spark, base, "click_records"), admin_user).select(
        "route", "topic_partition", "record_offset"))
    counts = routed.groupBy("route").agg(F.count(F.lit(1)).alias("records"))
    all_routes = spark.createDataFrame([(r,) for r in ROUTES], "route string")
    return all_routes.join(F.broadcast(counts), "route", "left").select(
        "route", F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def click_json_export(spark: SparkSession, base: str) -> DataFrame:
    """Decoded clicks as JSON text with every one of the ten fields written, nulls included."""
    c = clicks(spark, base)
    body = F.to_json(F.struct(*CLICK_FIELDS), {"ignoreNullFields": "false"})
    return c.select("record_key", "topic_partition", "record_offset", body.alias("json"))


def keyed_record_publish(spark: SparkSession, base: str, admin_user: str = ADMIN_USER) -> DataFrame:
    """Filtered clicks as key/value records with one ``traceId`` header.

    The value is the click as UTF-8 JSON; the trace id names the source record
    (``<partition>-<offset>``) so a published message can be traced back.
    """
    c = clicks(spark, base).where(F.col("userId") != F.lit(admin_user))
    value = F.encode(F.to_json(F.struct(*CLICK_FIELDS), {"ignoreNullFields": "false"}), "UTF-8")
    trace = F.encode(F.concat_ws("-", F.col("topic_partition").cast("string"),
                                 F.col("record_offset").cast("string")), "UTF-8")
    headers = F.array(F.struct(F.lit("traceId").alias("key"), trace.alias("value")))
    return c.select(F.col("record_key").alias("key"), value.alias("value"), headers.alias("headers"),
                    "topic_partition", "record_offset")


def click_transcode(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write decoded clicks as Avro records under their record key; return what was written."""
    target = out_dir or new_work_dir(spark, "click_transcode")
    avro.write_clicks(clicks(spark, base), target)
    return avro.read_clicks(spark, target)


def click_avro_roundtrip(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Decoded clicks written to Avro files and read back with the declared schema."""
    target = out_dir or new_work_dir(spark, "click_avro_roundtrip")
    avro.write_clicks(clicks(spark, base), target)
    return avro.read_clicks(spark, target)
