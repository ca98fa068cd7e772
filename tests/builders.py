"""Small shop tables built row by row for tests, written as Parquet files."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
TS = pa.timestamp("us", tz="UTC")
ADDRESS = pa.struct([("street", pa.string()), ("houseNr", pa.string()), ("zipCode", pa.string())])

SCHEMAS = {
    "click_records": pa.schema([("record_offset", pa.int64()), ("topic_partition", pa.int32()), ("record_ts", TS),
                                ("record_key", pa.string()), ("payload", pa.binary())]),
    "app_clicks": pa.schema([("record_offset", pa.int64()), ("topic_partition", pa.int32()), ("record_ts", TS),
                             ("record_key", pa.string()), ("userId", pa.string())]),
    "cart_events": pa.schema([("record_offset", pa.int64()), ("topic_partition", pa.int32()), ("record_ts", TS),
                              ("record_key", pa.string()), ("cartID", pa.string()), ("articleID", pa.string()),
                              ("changeType", pa.string())]),
    "order_events": pa.schema([("record_offset", pa.int64()), ("topic_partition", pa.int32()), ("record_ts", TS),
                               ("record_key", pa.string()), ("orderID", pa.string()), ("userID", pa.string()),
                               ("cartID", pa.string())]),
    "user_changes": pa.schema([("record_offset", pa.int64()), ("topic_partition", pa.int32()), ("record_ts", TS),
                               ("record_key", pa.string()), ("ID", pa.string()), ("name", pa.string()),
                               ("mail", pa.string()), ("address", ADDRESS), ("phone", pa.string())]),
    "article_changes": pa.schema([("record_offset", pa.int64()), ("topic_partition", pa.int32()), ("record_ts", TS),
                                  ("record_key", pa.string()), ("articleID", pa.string()), ("name", pa.string()),
                                  ("category", pa.string()), ("price", pa.float64()), ("description", pa.string())]),
    "article_feed": pa.schema([("articleId", pa.string()), ("timestamp", pa.string()), ("changeType", pa.string()),
                               ("name", pa.string()), ("category", pa.string()), ("price", pa.float64()),
                               ("stock", pa.int32()), ("description", pa.string()), ("record_offset", pa.int64()),
                               ("topic_partition", pa.int32()), ("record_ts", TS)]),
}


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def click_payload(click_id: str, user_id: str, **extra) -> bytes:
    body = {"clickId": click_id, "userId": user_id, "ip": "10.0.0.1", "knownIp": True, "request": "GET",
            "status": 200, "bytes": 10}
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not ...}).encode()


def write_table(folder: Path, name: str, rows: list[dict], file_name: str | None = None) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    schema = SCHEMAS[name]
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    path = folder / (file_name or f"{name}.parquet")
    pq.write_table(pa.table(cols, schema=schema), path)
    return path


def write_shop(folder: Path, **tables: list[dict]) -> Path:
    """Write every topic table; tables not given are written empty."""
    for name in SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return folder


def clicks_rows(specs: list[tuple], partition: int = 0) -> list[dict]:
    """``(offset, seconds, key, payload)`` tuples as click records."""
    return [{"record_offset": o, "topic_partition": partition, "record_ts": at(s), "record_key": k, "payload": p}
            for o, s, k, p in specs]


def article(offset: int, article_id: str, price: float | None, seconds: float = -100, name: str | None = None,
            category: str = "Home") -> dict:
    return {"record_offset": offset, "topic_partition": 0, "record_ts": at(seconds), "record_key": article_id,
            "articleID": article_id, "name": name or f"article {article_id}", "category": category,
            "price": price, "description": None}


def cart_event(offset: int, cart: str, article_id: str, change: str, seconds: float) -> dict:
    return {"record_offset": offset, "topic_partition": 0, "record_ts": at(seconds), "record_key": cart,
            "cartID": cart, "articleID": article_id, "changeType": change}


def order(offset: int, order_id: str, user: str, cart: str, seconds: float) -> dict:
    return {"record_offset": offset, "topic_partition": 0, "record_ts": at(seconds), "record_key": cart,
            "orderID": order_id, "userID": user, "cartID": cart}


def user(offset: int, key: str, mail: str | None = "a@shop.example", seconds: float = -100,
         tombstone: bool = False, name: str | None = None) -> dict:
    row = {"record_offset": offset, "topic_partition": 0, "record_ts": at(seconds), "record_key": key}
    if not tombstone:
        row.update({"ID": key, "name": name or f"user {key}", "mail": mail,
                    "address": {"street": "Main", "houseNr": "1", "zipCode": "12345"}, "phone": "123"})
    return row
