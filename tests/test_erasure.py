"""Erasure of deleted users on made-up records and on the shipped tables."""

import pytest
from pyspark.sql import functions as F

from shopstream.plans import erasure
from shopstream.sources.topics import read_table, table_path
from tests.builders import click_payload, clicks_rows, order, user, write_shop


def test_records_of_deleted_users_are_listed(spark, tmp_path):
    # Made-up users: "gone" is deleted, "back" was deleted and returned, "x" was never known.
    source = write_shop(
        tmp_path / "shop",
        user_changes=[user(1, "gone"), user(2, "back"), user(3, "gone", tombstone=True), user(4, "back", tombstone=True), user(5, "back"),
                      user(3, "gone", tombstone=True)],
        order_events=[order(1, "o1", "gone", "c", 1), order(1, "o1", "gone", "c", 1), order(2, "o2", "back", "c", 1), order(3, "o3", "Gone", "c", 1)],
        app_clicks=[{"record_offset": i, "topic_partition": 0, "userId": u} for i, u in enumerate(["gone", " gone", "x", "back"])],
        click_records=clicks_rows([(1, 0, "k", click_payload("c", "gone")), (2, 0, "k", b'{"userId": "gone"}'), (3, 0, "k", b'{"userId": "gone"'),
                                   (4, 0, "k", b'["gone"]'), (5, 0, "k", None), (6, 0, "gone", click_payload("c", "x"))]))
    got = erasure.user_data_erasure(spark, str(source)).collect()
    assert sorted((r["table_name"], r["record_offset"]) for r in got) == [
        ("app_clicks", 0), ("click_records", 1), ("click_records", 2), ("order_events", 1), ("user_changes", 1)]
    assert {r["userID"] for r in got} == {"gone"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listed_and_kept_records_are_all_records(spark, data_root, tmp_path, folder):
    base, out = f"{data_root}/{folder}", str(tmp_path / "out")
    erasure.write_erased_topics(spark, base, out)
    listed = spark.read.parquet(f"{out}/erased_records")
    assert not listed.isEmpty()
    ids = ["topic_partition", "record_offset"]
    for topic in erasure.TOPICS:
        rows, kept = read_table(spark, base, topic), spark.read.parquet(table_path(out, topic))
        assert kept.schema == rows.schema
        gone = rows.join(listed.where(F.col("table_name") == topic), ids, "left_semi")
        assert gone.count() + kept.count() == rows.count()
        assert kept.join(gone, ids, "left_semi").isEmpty()
    tombstones = [read_table(spark, b, "user_changes").where("ID is null").count() for b in (base, out)]
    assert tombstones[0] == tombstones[1]
    # What was written names no deleted user any more.
    assert erasure.user_data_erasure(spark, out).isEmpty()
