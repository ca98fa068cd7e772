"""Session semantics of the streaming jobs across micro-batches."""

from pathlib import Path
from shopstream.streaming import alerts, carts as stream_carts, clicks as stream_clicks
from tests.builders import (article, cart_event, click_payload, clicks_rows, order, user, write_shop,
                            write_table)


def _feed(tmp_path: Path, name: str, segments: list[list[dict]], run, **others):
    """Stream ``segments`` of table ``name`` one micro-batch each; return the output folder."""
    src = tmp_path / "src"
    write_shop(src, **{name: segments[0]}, **others)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run(str(src), out, ckpt)
    for i, seg in enumerate(segments[1:], start=2):
        write_table(src, name, seg, f"{name}-{i:04d}.parquet")
        run(str(src), out, ckpt)
    return out


def test_late_order_merges_sessions_and_the_dearer_item_wins(spark, tmp_path):
    cat = [article(1, "A", 15.0), article(2, "B", 16.0), article(3, "S", 1.0)]
    events = [cart_event(1, "c1", "A", "ADDED", -5), cart_event(2, "c2", "A", "ADDED", -5),
              cart_event(3, "c3", "B", "ADDED", -5), cart_event(4, "cs", "S", "ADDED", -5)]
    # Orders of A at 0 and 31 (two sessions), then B at 15 joins them; a far later order flushes.
    segments = [[order(1, "o1", "u", "c1", 0), order(2, "o2", "u", "c2", 31)],
                [order(3, "o3", "u", "c3", 15)],
                [order(4, "flush", "w", "cs", 10_000)]]

    def run(src, out, ckpt):
        stream_carts.run_high_value_customers(spark, src, out, ckpt, threshold=20)

    out = _feed(tmp_path, "order_events", segments, run, article_changes=cat, cart_events=events)
    (row,) = stream_carts.high_value_sessions(spark, out).collect()
    assert row["orderTotal"] == 46.0 and row["mostExpensiveCartItem"]["articleID"] == "B"


def test_grace_drops_orders_behind_the_watermark(spark, tmp_path):
    cat = [article(1, "X", 25.0)]
    events = [cart_event(i, f"c{i}", "X", "ADDED", -10) for i in range(1, 6)]
    segments = [[order(1, "b1", "b", "c1", 100)], [order(2, "b2", "b", "c2", 101)],
                [order(3, "x", "x", "c3", 90), order(4, "y", "y", "c4", 10)],
                [order(5, "flush", "z", "c5", 10_000)]]

    def run(src, out, ckpt):
        stream_carts.run_high_value_customers(spark, src, out, ckpt, threshold=20)

    out = _feed(tmp_path, "order_events", segments, run, article_changes=cat, cart_events=events)
    users = sorted(r["userID"] for r in stream_carts.high_value_sessions(spark, out).collect())
    assert users == ["b", "x"]


def test_early_alerts_grow_while_the_session_is_open(spark, tmp_path):
    first = clicks_rows([(i, i * 0.1, "k", click_payload("m", "u1")) for i in range(100)])
    second = clicks_rows([(100 + i, 10 + i * 0.1, "k", click_payload("m", "u1")) for i in range(20)])

    def run(src, out, ckpt):
        alerts.run_fraud_alerts(spark, src, out, ckpt)

    out = _feed(tmp_path, "click_records", [first, second], run, user_changes=[user(1, "u1")])
    counts = sorted(r["clickCount"] for r in alerts.read_fraud_alerts(spark, out).collect())
    assert counts == [100.0, 120.0]


def test_no_grace_sessions_drop_late_clicks(spark, tmp_path):
    first = clicks_rows([(1, 0, "a", click_payload("a", "u")), (2, 10, "b", click_payload("b", "u"))])
    second = clicks_rows([(3, 100, "c", click_payload("c", "u")), (4, 5, "late", click_payload("d", "u"))])
    third = clicks_rows([(5, 1000, "e", click_payload("e", "v"))])

    def run(src, out, ckpt):
        stream_clicks.run_sessions_no_grace(spark, src, out, ckpt)

    out = _feed(tmp_path, "click_records", [first, second, third], run)
    got = sorted((r["userId"], r["clicks"]) for r in stream_clicks.read_sessions_no_grace(spark, out).collect())
    assert got == [("u", 1), ("u", 2)]
