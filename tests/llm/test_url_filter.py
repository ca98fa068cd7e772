"""URL rules against a plain scan of all rules. All URLs here are made up."""

import random
import re

import numpy as np
import xxhash

from shopstream.llm.url_filter import DigestArray, apply_url_rules


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = ascii_lower(host)
    fits = []
    for rule, verdict in rules:
        name, _, start = rule.partition("/")
        name = ascii_lower(name)
        if name and (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(name) + 1 + len(start), len(name), f"{name}/{start}", verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_every_url_equals_a_scan_of_all_rules(spark):
    rng = random.Random(4)
    names = ["a", "b.a", "c.b.a", "É.a", "x-a", "b"]
    rules = [(f"{rng.choice(names)}/{''.join(rng.choices('pq/', k=rng.randrange(4)))}", rng.choice(["allow", "block"])) for _ in range(40)]
    rules += [("A.b", "block"), ("/no-host", "block"), ("b/p", "allow"), ("b/p", "block")]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'W.', 'a.'])}{rng.choice(names)}{rng.choice(['', '/', '?', '#'])}"
            f"{''.join(rng.choices('pq/?#', k=rng.randrange(6)))}" for _ in range(400)]
    urls += [None, "", "a/p", "://", "http://", "http://b", "x://a://b/p", "http://a:80/p", "http://b.a/" + "p" * 200_000, "http://a\n.a/p\nq"]
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], "id int, url string, rule string, verdict string")
    got = apply_url_rules(pages, spark.createDataFrame(rules, "rule string, verdict string"))
    assert got.columns == ["id", "url", "host", "path", "rule", "verdict"]
    assert {r["id"]: tuple(r)[2:] for r in got.collect()} == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a/b")], "id int, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert [tuple(r) for r in apply_url_rules(pages, none, keep=["id"]).collect()] == [(1, "a", "/b", None, "allow")]
    assert apply_url_rules(pages.where("id > 1"), none).collect() == []


def test_texts_with_the_same_digest_are_told_apart():
    stored = [("one", "1"), ("two", "2"), ("three", "3")]
    digest = np.uint64(xxhash.xxh64_intdigest(b"two", 42))
    data = [f"{t}\n{v}".encode() for t, v in stored]
    array = DigestArray(np.full(3, digest, np.uint64).view(np.int64), np.cumsum([len(d) for d in data]), np.frombuffer(b"".join(data), np.uint8))
    assert array.find(["two", "four"]) == ["2", None]
