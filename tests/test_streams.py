"""Streams resume after a stop without loss or repeats and end equal to the batch result."""

from pathlib import Path

from shopstream.plans import carts, clicks
from shopstream.streaming import carts as stream_carts
from shopstream.streaming import clicks as stream_clicks
from tests.builders import (article, cart_event, click_payload, clicks_rows, order, write_shop,
                            write_table)
from tests.compare import canonical


def _segments(tmp_path: Path, name: str, first: list[dict], second: list[dict], **others):
    """A streaming folder holding the first segment, and a batch folder holding all rows."""
    stream_dir, batch_dir = tmp_path / "stream", tmp_path / "batch"
    write_shop(stream_dir, **{name: first}, **others)
    write_shop(batch_dir, **{name: first + second}, **others)
    return stream_dir, batch_dir


def _run_twice(run, stream_dir: Path, name: str, second: list[dict], tmp_path: Path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run(str(stream_dir), out, ckpt, 1)
    run(str(stream_dir), out, ckpt, 1)
    write_table(stream_dir, name, second, f"{name}-0002.parquet")
    run(str(stream_dir), out, ckpt, 1)
    return out


def test_click_routing_stream_resumes_exactly_once(spark, tmp_path):
    rows = clicks_rows([(i, i, f"k{i}", click_payload(f"c{i}", "9000" if i % 4 == 0 else str(i))) for i in range(20)])
    rows += clicks_rows([(20, 20, "bad", b"{bad")])
    first, second = rows[:12], rows[10:]  # offsets 10 and 11 are read twice
    stream_dir, batch_dir = _segments(tmp_path, "click_records", first, second)

    def run(src, out, ckpt, n):
        stream_clicks.run_click_routing(spark, src, out, ckpt, max_files_per_trigger=n)

    out = _run_twice(run, stream_dir, "click_records", second, tmp_path)
    got = canonical(stream_clicks.read_click_routing(spark, out).collect())
    want = canonical(clicks.click_routing(spark, str(batch_dir)).collect())
    assert got == want and len(got) == 21


def test_click_dedup_stream_delivers_each_record_once(spark, tmp_path):
    rows = clicks_rows([(i, i, f"k{i}", click_payload(f"c{i}", "1")) for i in range(10)])
    stream_dir, batch_dir = _segments(tmp_path, "click_records", rows[:6], rows[3:])

    def run(src, out, ckpt, n):
        stream_clicks.run_click_dedup(spark, src, out, ckpt, max_files_per_trigger=n)

    out = _run_twice(run, stream_dir, "click_records", rows[3:], tmp_path)
    got = canonical(stream_clicks.read_click_dedup(spark, out).collect())
    assert got == canonical(clicks.read_click_records(spark, str(batch_dir)).collect())


def test_cart_totals_stream_equals_batch(spark, tmp_path):
    cat = [article(1, "A", 10.0), article(2, "B", 25.0)]
    events = [cart_event(i, f"c{i % 3}", "AB"[i % 2], "REMOVED" if i % 5 == 4 else "ADDED", i) for i in range(15)]
    events.append(cart_event(99, "c0", "unknown", "ADDED", 99))
    stream_dir, batch_dir = _segments(tmp_path, "cart_events", events[:9], events[7:], article_changes=cat)

    def run(src, out, ckpt, n):
        stream_carts.run_cart_totals(spark, src, out, ckpt, max_files_per_trigger=n)

    out = _run_twice(run, stream_dir, "cart_events", events[7:], tmp_path)
    got = canonical(stream_carts.cart_totals_table(spark, out).collect())
    assert got == canonical(carts.cart_totals(spark, str(batch_dir)).collect())


def test_order_matching_keeps_cart_state_across_restarts(spark, tmp_path):
    cat = [article(1, "A", 10.0), article(2, "B", 25.0)]
    src = tmp_path / "src"
    write_shop(src, article_changes=cat, cart_events=[cart_event(1, "c", "A", "ADDED", 0)],
               order_events=[order(1, "o1", "u", "c", 1)])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream_carts.run_order_matching(spark, str(src), out, ckpt, max_files_per_trigger=1)
    # After a stop: the cart grows (one event is a re-read copy) and is ordered again.
    write_table(src, "cart_events", [cart_event(1, "c", "A", "ADDED", 0), cart_event(2, "c", "B", "ADDED", 2)],
                "cart_events-0002.parquet")
    write_table(src, "order_events", [order(2, "o2", "u", "c", 3)], "order_events-0002.parquet")
    stream_carts.run_order_matching(spark, str(src), out, ckpt, max_files_per_trigger=1)
    got = {r["orderID"]: (r["orderTotal"], r["mostExpensiveCartItem"]["articleID"])
           for r in stream_carts.matched_orders(spark, out).collect()}
    assert got == {"o1": (10.0, "A"), "o2": (35.0, "B")}


def test_order_matching_with_idle_timeout_still_prices_orders(spark, tmp_path):
    cat = [article(1, "A", 10.0)]
    base = write_shop(tmp_path / "t", article_changes=cat, cart_events=[cart_event(1, "c", "A", "ADDED", 0)],
                      order_events=[order(1, "o1", "u", "c", 1)])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream_carts.run_order_matching(spark, str(base), out, ckpt, cart_idle_timeout_s=3600)
    (row,) = stream_carts.matched_orders(spark, out).collect()
    assert row["orderTotal"] == 10.0


def test_streams_read_folders_and_deliver_lower_offsets_that_come_later(spark, tmp_path):
    rows = clicks_rows([(i, i, f"k{i}", click_payload(f"c{i}", "1")) for i in range(12)])
    source, whole = tmp_path / "stream", tmp_path / "batch"
    folder = source / "click_records.parquet"
    write_table(folder, "click_records", rows[6:9], "part-0.parquet")
    write_table(folder, "click_records", rows[9:], "part-1.parquet")
    write_shop(whole, click_records=rows)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream_clicks.run_click_dedup(spark, str(source), out, ckpt)
    write_table(folder, "click_records", rows[:7], "part-2.parquet")  # offset 6 again, 0 to 5 for the first time
    stream_clicks.run_click_dedup(spark, str(source), out, ckpt)
    got = canonical(stream_clicks.read_click_dedup(spark, out).collect())
    assert got == canonical(clicks.read_click_records(spark, str(whole)).collect()) and len(got) == 12


def test_cart_totals_stream_counts_a_record_once_after_a_price_change(spark, tmp_path):
    source = write_shop(tmp_path / "shop", article_changes=[article(1, "A", 10.0)], cart_events=[cart_event(1, "c", "A", "ADDED", 1)])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream_carts.run_cart_totals(spark, str(source), out, ckpt)
    write_table(source, "article_changes", [article(2, "A", 12.0)])
    write_table(source, "cart_events", [cart_event(1, "c", "A", "ADDED", 1)], "cart_events-0002.parquet")
    stream_carts.run_cart_totals(spark, str(source), out, ckpt)
    row = stream_carts.cart_totals_table(spark, out).collect()[0]
    assert len(row["CartItems"]) == 1 and row["cartPrice"] in (10.0, 12.0)
