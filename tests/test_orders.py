"""Cart and order semantics on hand-computed cases (prices A=10, B=25, C=25, D=20, Z=0)."""

from shopstream.plans import carts
from tests.builders import article, cart_event, order, write_shop

CATALOG = [article(1, "A", 10.0), article(2, "B", 25.0), article(3, "C", 25.0), article(4, "D", 20.0),
           article(5, "Z", 0.0), article(6, "G", 5.0), article(7, "G", None)]


def _shop(tmp_path, events, orders_=()):
    return str(write_shop(tmp_path, article_changes=CATALOG, cart_events=events, order_events=list(orders_)))


def test_running_totals_and_log(spark, tmp_path):
    base = _shop(tmp_path, [cart_event(1, "c", "A", "ADDED", 0), cart_event(2, "c", "B", "ADDED", 1),
                            cart_event(3, "c", "B", "REMOVED", 2)])
    changes = sorted(carts.cart_total_changelog(spark, base).collect(), key=lambda r: r["record_offset"])
    assert [r["running_total"] for r in changes] == [10.0, 35.0, 10.0]
    (total,) = carts.cart_totals(spark, base).collect()
    assert total["cartPrice"] == 10.0 and [i["articleID"] for i in total["CartItems"]] == ["A", "B", "B"]
