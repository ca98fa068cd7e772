"""Order holds and sales facts on made-up shop records."""

import random
import time
from shopstream.streaming import carts as stream_carts
from shopstream.streaming import holds
from shopstream.streaming import tables as stream_tables
from tests.builders import article, at, cart_event, click_payload, clicks_rows, order, user, write_shop, write_table


def test_late_clicks_revise_decisions_in_any_arrival_order(spark, tmp_path):
    # u clicks every second from 0 to 5: the 4th click comes at 3. v's clicks lie too far apart.
    clicks = clicks_rows([(i, i, "k", click_payload("c", "u")) for i in range(6)]
                         + [(10 + i, i * 40, "k", click_payload("c", "v")) for i in range(5)])
    placed = [order(1, "o1", "u", "c1", 2.5), order(2, "o2", "u", "c2", 3), order(3, "o3", "v", "c3", 500), order(4, "o4", "u", "c4", 90)]
    want = {"o1": None, "o2": at(3), "o3": None, "o4": at(3)}
    random.Random(5).shuffle(clicks)
    source = write_shop(tmp_path / "shop", click_records=clicks[:5], order_events=placed[1:])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for late_clicks, late_orders in [([], []), (clicks[4:], placed[:2])]:
        if late_clicks:
            write_table(source, "click_records", late_clicks, "click_records-2.parquet")
            write_table(source, "order_events", late_orders, "order_events-2.parquet")
        holds.run_order_holds(spark, str(source), out, ckpt, min_clicks=4, snapshot_every=1)
    got = holds.order_decisions(spark, out).collect()
    assert {r["orderID"]: r["flagged_at"] and r["flagged_at"].timestamp() for r in got} == {o: t and t.timestamp() for o, t in want.items()}
    assert all(r["held"] == (r["flagged_at"] is not None) for r in got)


def test_a_running_stream_sees_new_events_and_price_changes(spark, tmp_path):
    source = write_shop(tmp_path / "shop", article_changes=[article(1, "A", 10.0)], cart_events=[cart_event(1, "c", "A", "ADDED", 1)])
    out = str(tmp_path / "out")

    def wait_for(total):
        for _ in range(240):
            if any(p.name == "_SUCCESS" for p in (tmp_path / "out").glob("batch_id=*/*")):
                rows = stream_carts.cart_totals_table(spark, out).collect()
                if rows and rows[0]["cartPrice"] == total:
                    return True
            time.sleep(0.5)
        return False

    query = stream_carts.run_cart_totals(spark, str(source), out, str(tmp_path / "ckpt"), every="1 second")
    try:
        assert wait_for(10.0)
        write_table(source, "article_changes", [article(1, "A", 10.0), article(2, "A", 12.5)])
        write_table(source, "cart_events", [cart_event(2, "c", "A", "ADDED", 2)], "cart_events-2.parquet")
        assert wait_for(25.0) and query.isActive
    finally:
        query.stop()


def test_named_user_table_survives_a_restart_and_reads_one_snapshot(spark, tmp_path):
    from shopstream.streaming.common import kept_folders

    source = write_shop(tmp_path / "shop", user_changes=[user(1, "1"), user(2, "2")])
    args = (spark, str(source), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    stream_tables.run_user_directory(*args, name="shop_users", snapshot_every=2)
    for i, change in enumerate([user(3, "1", tombstone=True), user(4, "3"), user(5, "2", "new")]):
        write_table(source, "user_changes", [change], f"user_changes-{i}.parquet")
        stream_tables.run_user_directory(*args, name="shop_users", snapshot_every=2)
    assert [f.split("/")[-2] for f in kept_folders(spark, args[2])] == ["snapshots"]
    spark.sql("DROP VIEW shop_users")  # as in a new session without a metastore
    stream_tables.run_user_directory(*args, name="shop_users", snapshot_every=2)
    assert sorted((r["ID"], r["mail"]) for r in spark.table("shop_users").collect()) == [("2", "new"), ("3", "a@shop.example")]
