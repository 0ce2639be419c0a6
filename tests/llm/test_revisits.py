"""Revisits of made-up archive records."""

import datetime as dt
import random

from tickflow.llm.revisits import UPDATED_HEADERS, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, payload_digest string"


def at(hour):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


def test_revisits_take_the_latest_earlier_response(spark):
    records = [
        (1, "http://A.example/x?b=1&a=2", at(0), "response", 200, {"etag": '"1"', "content-length": "9", "date": "old"}, "d1"),
        (2, "https://a.example:443/x?a=2&b=1#top", at(5), "revisit", 304, {"etag": 'W/"1"', "content-length": "0", "date": "new"}, None),
        (3, "http://a.example/x?a=2&b=1", at(6), "response", 200, {"etag": '"2"'}, "d2"),
        (4, "http://a.example/x?a=2&b=1", at(30), "revisit", 304, {"etag": '"1"'}, None),
        (5, "http://a.example/x?a=2&b=1", at(30), "revisit", 304, None, None),
        (6, "http://b.example", at(1), "revisit", 304, {}, None),
        (7, None, at(1), "revisit", 304, {}, None),
    ]
    found = {row["record_id"]: row for row in resolve_revisits(spark.createDataFrame(records, SCHEMA)).collect()}
    assert {i: row["outcome"] for i, row in found.items()} == {2: "resolved", 4: "changed", 5: "unchecked", 6: "no_response", 7: "no_response"}
    assert found[2]["response_id"] == 1 and found[2]["headers"] == {"etag": 'W/"1"', "content-length": "9", "date": "new"}


def expected(records):
    """The outcome and response of each revisit, and its merged headers, by a plain loop."""
    found = {}
    for record_id, url, captured_at, kind, _, headers, digest in records:
        if kind != "revisit":
            continue
        earlier = [r for r in records if r[3] == "response" and r[4] == 200 and r[1] == url and (r[2], r[0]) < (captured_at, record_id)]
        if not earlier:
            found[record_id] = ("no_response", None, None)
            continue
        response = max(earlier, key=lambda r: (r[2], r[0]))
        pairs = [(response[5].get(name), headers.get(name)) for name in ("etag", "last-modified")] + [(response[6], digest)]
        same = next((old == new for old, new in pairs if old and new), None)
        if same:
            updated = {name: value for name, value in headers.items() if name in UPDATED_HEADERS}
            found[record_id] = ("resolved", response[0], response[5] | updated)
        else:
            found[record_id] = ("unchecked" if same is None else "changed", None, None)
    return found


def test_revisits_equal_a_plain_loop(spark):
    chance = random.Random(3)
    records = []
    for record_id in range(600):  # captures made up for the test; most are of one page, many at one moment
        headers = {name: chance.choice("ab") for name in ("etag", "last-modified", "date", "server") if chance.random() < 0.6}
        kind, status = chance.choice([("response", 200), ("response", 404), ("revisit", 304), ("revisit", 304)])
        url = chance.choice(["a.example/"] * 4 + ["b.example/x", "c.example/"])
        records.append((record_id, url, at(chance.randrange(80) / 4), kind, status, headers, chance.choice(["d1", "d2", None])))
    # Further columns have names that the operator uses itself.
    table = spark.createDataFrame([(*record, "x", "x", "x") for record in records], f"{SCHEMA}, outcome string, response_id string, bucket string")
    found = {row["record_id"]: (row["outcome"], row["response_id"], row["headers"]) for row in resolve_revisits(table).collect()}
    assert found == expected(records)
    assert resolve_revisits(table.filter("false")).count() == 0
