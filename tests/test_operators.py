"""Operators checked against brute-force versions on built rows."""

import datetime
import itertools
import random

from pyspark.sql import functions as F
from shopstream.operators.graph import connected_components
from shopstream.operators.pairs import frequent_pairs
from shopstream.operators.tables import current_rows
from tests.builders import at


def _brute_sessions(times, gap):
    out, cur = [], None
    for t in sorted(times):
        if cur and t - cur[1] <= gap:
            cur = [cur[0], t, cur[2] + 1]
        else:
            if cur:
                out.append(tuple(cur))
            cur = [t, t, 1]
    return out + [tuple(cur)] if cur else out


def test_components_equal_union_find(spark):
    rng = random.Random(9)
    edges = [(f"u{rng.randrange(60):02d}", f"ip{rng.randrange(70)}") for _ in range(90)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_ip = {}
    for u, ip in edges:
        find(u)
        if ip in by_ip:
            a, b = find(u), find(by_ip[ip])
            parent[max(a, b)] = min(a, b)
        by_ip.setdefault(ip, u)
    members = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    want = {u: min(ms) for ms in members.values() for u in ms}
    got = connected_components(spark.createDataFrame(edges, "u string, ip string"), "u", "ip").collect()
    assert {r["u"]: r["component"] for r in got} == want


def test_frequent_pairs_equal_brute_force_with_big_carts(spark):
    rng = random.Random(2)
    rows = [(f"c{c}", f"a{rng.randrange(12):02d}") for c in range(40) for _ in range(rng.randrange(1, 5))]
    rows += [("big1", f"a{i:02d}") for i in range(12)] + [("big2", f"a{i:02d}") for i in range(0, 12, 2)]
    carts = {}
    for c, a in rows:
        carts.setdefault(c, set()).add(a)
    counts = {}
    for arts in carts.values():
        for p in itertools.combinations(sorted(arts), 2):
            counts[p] = counts.get(p, 0) + 1
    want = {p: n for p, n in counts.items() if n >= 2}
    df = spark.createDataFrame(rows, "cartID string, articleID string")
    got = frequent_pairs(df, 2).collect()
    assert {(r[0], r[1]): r[2] for r in got} == want


def test_latest_record_and_tombstones(spark):
    rows = [("1", 1, "v1"), ("1", 2, "v2"), ("2", 3, "v1"), ("2", 4, None), ("3", 5, "v1"), ("3", 6, None),
            ("3", 7, "v3")]
    df = spark.createDataFrame([(k, o, 0, v) for k, o, v in rows],
                               "record_key string, record_offset long, topic_partition int, ID string")
    got = {r["record_key"]: r["ID"] for r in current_rows(df, "ID").collect()}
    assert got == {"1": "v2", "3": "v3"}


def test_bucketed_running_and_neighbours_equal_plain_windows(spark):
    from shopstream.operators.prefix import bucketed_neighbour, bucketed_running

    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.6 else rng.choice("abc"), off, rng.randrange(-5, 9) if off % 7 else None)
            for off in range(300)]
    df = spark.createDataFrame(rows, "k string, off long, v long")
    bucket = F.floor(F.col("off") / 7)
    running = bucketed_running(df, ["k"], bucket, ["off"], {"s": F.col("v"), "m": F.col("v")}, how="sum")
    maxed = bucketed_running(df, ["k"], bucket, ["off"], {"m": F.col("v")}, how="max", inclusive=False)
    nxt = bucketed_neighbour(df, ["k"], bucket, ["off"], ["off", "v"], "n")
    prv = bucketed_neighbour(df, ["k"], bucket, ["off"], ["off"], "p", direction="previous")
    by_key = {}
    for k, off, v in rows:
        by_key.setdefault(k, []).append((off, v))
    want_sum, want_max, want_next, want_prev = {}, {}, {}, {}
    for k, items in by_key.items():
        items.sort()
        total, seen, best = 0, False, None
        for i, (off, v) in enumerate(items):
            if v is not None:
                total, seen = total + v, True
            want_sum[off] = total if seen else None
            want_max[off] = best
            if v is not None:
                best = v if best is None else max(best, v)
            want_next[off] = items[i + 1] if i + 1 < len(items) else None
            want_prev[off] = items[i - 1][0] if i else None
    assert {r["off"]: r["s"] for r in running.collect()} == want_sum
    assert {r["off"]: r["m"] for r in maxed.collect()} == want_max
    assert {r["off"]: (tuple(r["n"]) if r["n"] else None) for r in nxt.collect()} == want_next
    assert {r["off"]: (r["p"]["off"] if r["p"] else None) for r in prv.collect()} == want_prev


def test_sessions_ignore_row_order(spark, data_root, tmp_path):
    from shopstream.plans.click_analytics import user_click_sessions

    base = f"{data_root}/sf0.01"
    a = user_click_sessions(spark, base)
    c = spark.read.parquet(f"{base}/click_records.parquet")
    shuffled_dir = str(tmp_path)
    c.orderBy(F.rand(3)).repartition(5).write.mode("overwrite").parquet(f"{shuffled_dir}/click_records.parquet")
    b = user_click_sessions(spark, shuffled_dir)
    assert sorted(a.collect()) == sorted(b.collect())


def test_cart_total_is_signed_sum_of_its_log(spark, data_root):
    from decimal import Decimal

    from shopstream.plans.carts import cart_totals

    for r in cart_totals(spark, f"{data_root}/sf0.01").collect():
        signed = [Decimal(repr(i["price"])) * (1 if i["changeType"] == "ADDED" else -1)
                  for i in r["CartItems"] if i["price"] is not None]
        if signed:
            assert abs(float(sum(signed)) - r["cartPrice"]) < 1e-6
        else:
            assert r["cartPrice"] is None


def test_broadcast_only_under_both_bounds(spark):
    from shopstream.operators.joins import broadcast_if_bounded, table_size

    small = spark.createDataFrame([(str(i), "x" * 10) for i in range(100)], "k string, v string")
    rows, size = table_size(small)
    assert rows == 100 and size > 100 * 10
    probe = spark.range(1000).select(F.col("id").cast("string").alias("k"))

    def plan(lookup):
        return probe.join(lookup, "k")._jdf.queryExecution().executedPlan().toString()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(broadcast_if_bounded(small))
        assert "BroadcastHashJoin" not in plan(broadcast_if_bounded(small, max_bytes=100))
        assert "BroadcastHashJoin" not in plan(broadcast_if_bounded(small, max_rows=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_kafka_records_map_to_the_topic_table_layout(spark):
    import datetime as dt

    from shopstream.functions.clicks import with_decoded_click
    from shopstream.sources.kafka import _as_topic_table

    # Made-up record in the column layout of Spark's Kafka source.
    raw = spark.createDataFrame(
        [(b"k1", b'{"clickId": "k1", "userId": "7", "ip": "x", "request": "GET"}', "shop.clicks.raw", 2, 41,
          dt.datetime(2026, 3, 3, 12, 0), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    (row,) = with_decoded_click(_as_topic_table(raw)).collect()
    assert (row["record_key"], row["topic_partition"], row["record_offset"]) == ("k1", 2, 41)
    assert row["decoded"] and row["userId"] == "7"


def test_late_records_need_more_than_five_seconds(spark, tmp_path):
    from shopstream.plans.audits import late_record_report
    from tests.builders import click_payload, clicks_rows, write_shop

    # Offsets in arrival order; times in seconds. Offset 3 is exactly 5 s behind (not late),
    # offset 4 is 5.5 s behind (late), offset 5 repeats offset 4 (a copy).
    specs = [(1, 10, "a", click_payload("a", "1")), (2, 20, "b", click_payload("b", "1")),
             (3, 15, "c", click_payload("c", "1")), (4, 14.5, "d", click_payload("d", "1")),
             (4, 14.5, "d", click_payload("d", "1"))]
    base = str(write_shop(tmp_path, click_records=clicks_rows(specs)))
    rows = {r["table_name"]: r for r in late_record_report(spark, base).collect()}
    click = rows["click_records"]
    assert (click["records"], click["late_records"], click["max_lateness_s"]) == (4, 1, 5.5)
