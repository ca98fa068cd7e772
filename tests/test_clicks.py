"""Decoding, dead letters and routing of hand-built click records."""

import json

from pyspark.sql import functions as F

from shopstream.plans import click_analytics, clicks
from tests.builders import at, click_payload, clicks_rows, write_shop

# Made-up clicks of a customer and of the admin user.
CORRECT = {"clickId": "c1", "userId": "17", "ip": "10.1.2.3", "knownIp": True, "request": "GET", "status": 200,
           "bytes": 512, "productId": "5", "referrer": "shop.example.com", "userAgent": "test"}
ADMIN = {**CORRECT, "clickId": "c2", "userId": "9000"}


def _tables(tmp_path, specs):
    return str(write_shop(tmp_path, click_records=clicks_rows(specs)))


def test_regular_user_is_filtered_and_admin_is_erroneous(spark, tmp_path):
    base = _tables(tmp_path, [(1, 0, "123456789", json.dumps(CORRECT).encode()),
                              (2, 1, "9000", json.dumps(ADMIN).encode())])
    rows = {r["record_offset"]: r for r in clicks.click_routing(spark, base).collect()}
    assert rows[1]["route"] == "filtered" and rows[2]["route"] == "erroneous"
    for offset, expected, key in [(1, CORRECT, "123456789"), (2, ADMIN, "9000")]:
        got = rows[offset].asDict()
        assert {k: got[k] for k in expected} == expected
        assert got["record_key"] == key


def test_lenient_fields_decode(spark, tmp_path):
    # Made-up payloads: absent primitives, an integer sent as text, and an unknown field.
    missing = json.dumps({"clickId": "a", "userId": "1", "ip": "x", "request": "GET", "extra": [1, 2]}).encode()
    as_text = click_payload("b", "1", status="201")
    base = _tables(tmp_path, [(1, 0, "a", missing), (2, 1, "b", as_text)])
    rows = {r["record_offset"]: r for r in clicks.parse_clicks(spark, base).collect()}
    assert (rows[1]["status"], rows[1]["bytes"], rows[1]["knownIp"]) == (0, 0, False)
    assert rows[2]["status"] == 201


def test_undecodable_records_are_dead_letters_with_bytes_unchanged(spark, tmp_path):
    # Made-up broken payloads, one per failure class.
    bad = [b"{bad", b"", None, json.dumps({"clickId": "c", "ip": "x", "request": "GET"}).encode(),
           b"{'clickId': 'q'}", b"\xff\xfe{}", click_payload("d", "1", status="2x"),
           click_payload("e", "1", bytes=2 ** 40), click_payload("f", "1", knownIp="yes")]
    specs = [(i, i, f"k{i}", p) for i, p in enumerate(bad)] + [(99, 99, "ok", click_payload("ok", "1"))]
    base = _tables(tmp_path, specs)
    dead = {r["record_offset"]: r for r in clicks.dead_letter_clicks(spark, base).collect()}
    assert set(dead) == set(range(len(bad)))
    for i, payload in enumerate(bad):
        assert dead[i]["payload"] == (bytearray(payload) if payload is not None else None)
        assert dead[i]["record_key"] == f"k{i}" and dead[i]["reason"]
    parsed = clicks.parse_clicks(spark, base).select("record_offset").collect()
    assert [r[0] for r in parsed] == [99]


def test_routes_partition_distinct_records(spark, tmp_path):
    specs = [(1, 0, "a", click_payload("a", "1")), (1, 0, "a", click_payload("a", "1")),
             (2, 1, "b", click_payload("b", "9000")), (3, 2, "c", click_payload("c", " 9000")),
             (4, 3, None, None)]
    base = _tables(tmp_path, specs)
    routed = clicks.click_routing(spark, base)
    counts = {r["route"]: r["records"] for r in clicks.click_ingest_metrics(spark, base).collect()}
    assert counts == {"filtered": 2, "erroneous": 1, "dead_letter": 1}
    assert routed.count() == 4 and routed.select("record_offset").distinct().count() == 4


def test_json_export_round_trips_with_nulls(spark, tmp_path):
    base = _tables(tmp_path, [(1, 0, "a", click_payload("a", "1", referrer=None))])
    row = clicks.click_json_export(spark, base).collect()[0]
    doc = json.loads(row["json"])
    assert set(doc) == set(CORRECT) and doc["referrer"] is None and doc["productId"] is None


def test_avro_round_trip_keeps_every_value(spark, tmp_path):
    base = _tables(tmp_path, [(1, 0, "a", click_payload("a", "1", productId="p")), (2, 0, None, click_payload("b", "2"))])
    out = str(tmp_path / "avro")
    back = clicks.click_avro_roundtrip(spark, base, out)
    want = clicks.parse_clicks(spark, base)
    assert sorted(back.collect()) == sorted(want.select(*back.columns).collect())


def test_keyed_records_carry_one_trace_header(spark, tmp_path):
    base = _tables(tmp_path, [(1, 0, "a", click_payload("a", "1")), (2, 0, "b", click_payload("b", "9000"))])
    rows = clicks.keyed_record_publish(spark, base).collect()
    assert [r["key"] for r in rows] == ["a"]
    (header,) = rows[0]["headers"]
    assert header["key"] == "traceId" and len(header["value"]) > 0
    assert json.loads(bytes(rows[0]["value"]))["clickId"] == "a"


def test_fraud_needs_the_threshold_and_a_known_user(spark, tmp_path):
    from tests.builders import user
    specs = [(i, i * 0.01, "x", click_payload("m1", "u1")) for i in range(99)]
    specs += [(1000 + i, i * 0.01, "y", click_payload("m2", "u2")) for i in range(100)]
    specs += [(2000 + i, i * 0.01, "z", click_payload("m3", "ghost")) for i in range(100)]
    base = str(write_shop(tmp_path, click_records=clicks_rows(specs), user_changes=[user(1, "u1"), user(2, "u2")]))
    rows = click_analytics.click_fraud(spark, base).collect()
    assert [(r["userID"], r["clickCount"]) for r in rows] == [("u2", 100.0)]


def test_referrer_hosts_are_normalised(spark, tmp_path):
    specs = [(1, 0, "a", click_payload("a", "1", referrer="WWW.Shop.Example/")),
             (2, 0, "b", click_payload("b", "2", referrer=" shop.example")), (3, 0, "c", click_payload("c", "3"))]
    base = _tables(tmp_path, specs)
    got = {r["host"]: (r["clicks"], r["users"]) for r in click_analytics.referrer_host_counts(spark, base).collect()}
    assert got == {"shop.example": (2, 2), None: (1, 1)}


def test_sample_is_repeatable_and_near_its_fraction(spark, tmp_path):
    specs = [(i, i, str(i), click_payload(str(i), str(i % 7), status=200 if i % 3 else 500)) for i in range(20000)]
    base = _tables(tmp_path, specs)
    a = click_analytics.stratified_click_sample(spark, base, 0.01, seed=3)
    b = click_analytics.stratified_click_sample(spark, base, 0.01, seed=3)
    assert sorted(a.select("record_offset").collect()) == sorted(b.select("record_offset").collect())
    for status, n in [(200, 13333), (500, 6667)]:
        k = a.where(F.col("status") == status).count()
        assert abs(k - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 2


def test_routing_writes_three_outputs_and_counts_them(spark, tmp_path):
    specs = [(1, 0, "a", click_payload("a", "1")), (2, 1, "b", click_payload("b", "9000")),
             (3, 2, "c", b"{bad"), (3, 2, "c", b"{bad")]
    base = _tables(tmp_path, specs)
    out = str(tmp_path / "routes")
    counts = clicks.write_click_routes(spark, base, out)
    assert counts == {"filtered": 1, "erroneous": 1, "dead_letter": 1}
    written = spark.read.parquet(f"{out}/clicks")
    assert sorted((r["route"], r["record_key"]) for r in written.collect()) == [("erroneous", "b"), ("filtered", "a")]
    (dead,) = spark.read.parquet(f"{out}/dead_letter").collect()
    assert bytes(dead["payload"]) == b"{bad" and dead["record_key"] == "c"


def test_orders_are_credited_to_the_latest_session_within_the_window(spark, tmp_path):
    from tests.builders import order

    specs = [(1, 0, "a", click_payload("a", "u")), (2, 10, "b", click_payload("b", "u")),
             (3, 100, "c", click_payload("c", "u")), (4, 5000, "d", click_payload("d", "u"))]
    ords = [order(1, "o1", "u", "c1", 200),    # after the second session started: credited to it only
            order(2, "o2", "u", "c2", 5000 + 1801)]  # more than 30 minutes after the last session
    base = str(write_shop(tmp_path, click_records=clicks_rows(specs), order_events=ords))
    (day,) = click_analytics.session_conversion_funnel(spark, base).collect()
    assert (day["sessions"], day["converted_sessions"]) == (3, 1)


def test_a_payload_must_hold_exactly_one_object(spark, tmp_path):
    # Made-up payloads around one valid click.
    good = click_payload("a", "7").decode()
    accepted = [good, f" \t\n{good}\r\n", good[:-1] + ', "x": 1, "x": 2}']
    refused = [good + good, f"{good},{good}", f"{good} junk}}", f"{good}][{good}", f'{good}, "x": {good}', f"[{good}]", "{}"]
    base = _tables(tmp_path, [(i, i, "k", p.encode()) for i, p in enumerate(accepted + refused)])
    got = {r["record_offset"] for r in clicks.parse_clicks(spark, base).collect()}
    assert got == set(range(len(accepted)))


def test_returning_users(spark, tmp_path):
    week = 7 * 86400
    web = clicks_rows([(1, week, "k", click_payload("a", "exact")), (2, week - 1, "k", click_payload("b", "early")),
                       (3, week + 5, "k", click_payload("c", "exact")), (4, week, "k", click_payload("d", "new"))])
    app = [dict(record_offset=i, topic_partition=0, record_ts=at(s), record_key=u, userId=u)
           for i, (u, s) in enumerate([("exact", 0), ("early", 0), ("gone", 0), ("app", 10), ("app", week + 20)])]
    base = str(write_shop(tmp_path, click_records=web, app_clicks=app + app[:2]))
    rows = click_analytics.returning_users(spark, base).collect()
    assert [(str(r["day"]), r["returning_users"]) for r in rows] == [("2026-03-09", 2)]
