"""Price drop alerts: made-up shop records in several arrival orders, with a restart after each part."""

import pytest

from shopstream.streaming import price_alerts
from tests.builders import article, cart_event, order, write_shop, write_table

PRICES = [article(1, "A", 10.0), article(2, "A", 8.0, seconds=10), article(3, "A", 9.0, seconds=20), article(4, "A", 5.0, seconds=30),
          article(5, "A", None, seconds=40), article(6, "A", 1.0, seconds=50), article(7, "B", 3.0), article(8, "B", 2.0, seconds=30)]
CHANGES = [cart_event(1, "kept", "A", "ADDED", 10), cart_event(2, "removed", "A", "ADDED", 1), cart_event(3, "removed", "A", "REMOVED", 30),
           cart_event(4, "ordered", "A", "ADDED", 1), cart_event(5, "ordered", "B", "ADDED", 40), cart_event(6, "never", "A", "REMOVED", 1),
           cart_event(7, "never", "A", "ADDED", 2), cart_event(8, "back", "B", "ADDED", 1), cart_event(9, "back", "B", "REMOVED", 2),
           cart_event(10, "back", "B", "ADDED", 3), cart_event(10, "back", "B", "ADDED", 3)]
ORDERS = [order(1, "o1", "u", "ordered", 30), order(2, "o2", "u", "ordered", 60)]
WANT = [(2, "kept", 10.0, 8.0), (2, "ordered", 10.0, 8.0), (2, "removed", 10.0, 8.0), (4, "kept", 9.0, 5.0), (8, "back", 3.0, 2.0)]


@pytest.mark.parametrize("parts", [
    [("article_changes", PRICES), ("cart_events", CHANGES), ("order_events", ORDERS)],
    # Without the record in between, the price seems to drop from 10 to 5; without orders and removals more carts are open.
    [("cart_events", CHANGES[:2] + CHANGES[3:]), ("article_changes", PRICES[:1] + PRICES[3:]), ("cart_events", CHANGES[2:3]),
     ("order_events", ORDERS), ("article_changes", PRICES[1:4])],
])
def test_alerts_do_not_depend_on_the_arrival_order(spark, tmp_path, parts):
    source = write_shop(tmp_path / "shop")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, (name, rows) in enumerate(parts):
        write_table(source, name, rows, f"{name}-{i}.parquet")
        price_alerts.run_price_drop_alerts(spark, str(source), out, ckpt, snapshot_every=2)
    got = price_alerts.standing_alerts(spark, out).collect()
    assert sorted((r["record_offset"], r["cartID"], r["old_price"], r["new_price"]) for r in got) == WANT
