"""Brute-force checks: window totals against plain-Python bucketing, decoding against Python's json."""

import collections
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickflow.operators import analyses, windows
from tickflow.operators.decode import classify_messages, decode_ticks
from tickflow.schema import MESSAGE_SCHEMA, TICK_SCHEMA
from tickflow.sources.tables import read_messages

EPOCH = dt.datetime(1970, 1, 1)
DAY = dt.datetime(2024, 3, 4)

tick_rows = st.lists(
    st.tuples(
        st.sampled_from(["QXRT", "qxrt", "QXRT ", "ÅB", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=3 * 3600).map(lambda s: DAY + dt.timedelta(seconds=s))),
        st.integers(min_value=-2000, max_value=2000).map(lambda c: c / 4),
        st.integers(min_value=-2000, max_value=2000).map(lambda c: c / 4),
        st.integers(min_value=-10**6, max_value=10**6).map(float),
    ),
    min_size=0,
    max_size=60,
)


def bucket_starts(time, length, slide):
    seconds = int((time - EPOCH).total_seconds())
    last = seconds - seconds % slide
    return [EPOCH + dt.timedelta(seconds=s) for s in range(last - length + slide, last + 1, slide)]


def brute_totals(rows, length, slide):
    out = collections.defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for symbol, time, open_, close, volume in rows:
        if time is None:
            continue
        for start in bucket_starts(time, length, slide):
            acc = out[(start, symbol)]
            acc[0] += open_
            acc[1] += close
            acc[2] += abs(volume)
            acc[3] += 1
    return {k: tuple(v) for k, v in out.items()}


def spark_totals(df):
    return {(r["window_start"], r["symbol"]): (r["sum_open"], r["sum_close"], r["total_volume"], r["tick_count"]) for r in df.collect()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tick_rows, partitions=st.integers(min_value=1, max_value=5))
def test_window_totals_match_brute_force(spark, rows, partitions):
    data = [(s, t, o, c, o, c, v, t or DAY) for s, t, o, c, v in rows]
    ticks = spark.createDataFrame(data, TICK_SCHEMA).repartition(partitions)
    brute_rows = [(s, t, o, c, v) for s, t, o, c, v in rows]
    assert spark_totals(windows.sliding_totals(ticks)) == brute_totals(brute_rows, 600, 300)
    assert spark_totals(windows.tumbling_totals(ticks)) == brute_totals(brute_rows, 600, 600)
    sma = {(r["window_start"], r["symbol"]): r["sma"] for r in analyses.simple_moving_average(ticks).collect()}
    expected = {k: v[1] / v[3] for k, v in brute_totals(brute_rows, 600, 300).items()}
    assert sma.keys() == expected.keys()
    assert all(abs(sma[k] - expected[k]) <= 1e-9 * max(1.0, abs(expected[k])) for k in sma)


DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def python_reason(value: bytes | None):
    """Classify one message with Python's json module, independently of the Spark code."""
    if value is None:
        return "null_value"
    text = value.decode("utf-8")
    if text.strip(" \t\r\n\f\v") == "":
        return "empty_value"
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "not_object"
    if obj.get("timestamp") is None:
        return "missing_timestamp"
    price = obj.get("priceData")
    if not isinstance(price, dict):
        return "missing_price_data"
    for field in ("open", "close", "high", "low", "volume"):
        x = price.get(field)
        if x is None or (isinstance(x, (int, float)) and not isinstance(x, bool)):
            continue
        if isinstance(x, str) and DECIMAL.fullmatch(x):
            continue
        return "bad_number"
    return None


def test_reasons_match_python_json(spark, sf001):
    for folder in (sf001, os.path.join(os.path.dirname(sf001), "odd")):
        table = pq.read_table(os.path.join(folder, "tick_messages.parquet"), columns=["partition", "offset", "value"])
        expected = collections.Counter(
            ((p, o), python_reason(v)) for p, o, v in zip(*(table.column(c).to_pylist() for c in ("partition", "offset", "value")))
        )
        classified = classify_messages(read_messages(spark, folder)).select("partition", "offset", "reason").collect()
        got = collections.Counter(((r["partition"], r["offset"]), r["reason"]) for r in classified)
        assert got == expected


field_value = st.one_of(
    st.none(),
    st.integers(min_value=-10**12, max_value=10**12),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.sampled_from(["1.5", "-2", "+3.25e-4", "1E5", "abc", "NaN", "", "1,200", " 1.5", "1.", ".5", "n/a", "0"]),
    st.booleans(),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.sampled_from(["x", "y"]), st.integers(), max_size=1),
)
missing = object()
message = st.fixed_dictionaries(
    {
        "symbol": st.one_of(st.just(missing), st.none(), st.sampled_from(["QXRT", " q ", "ÅB"])),
        "timestamp": st.one_of(st.just(missing), st.none(), st.sampled_from(["2024-03-04 09:05:07", "2024-3-4 9:5:7", "junk"])),
        "priceData": st.one_of(
            st.just(missing),
            st.none(),
            st.sampled_from(["x", 5, True]),
            st.dictionaries(st.sampled_from(["open", "close", "high", "low", "volume", "extra"]), field_value, max_size=6),
        ),
        "seq": st.one_of(st.just(missing), st.integers()),
    }
)


def render(fields, order):
    present = {k: v for k, v in fields.items() if v is not missing}
    keys = sorted(present, key=lambda k: order.index(k) if k in order else 0)
    return json.dumps({k: present[k] for k in keys}, ensure_ascii=False)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(messages=st.lists(message, min_size=1, max_size=40), order=st.permutations(["symbol", "timestamp", "priceData", "seq"]))
def test_generated_messages_match_python_json(spark, messages, order):
    texts = [render(m, order) for m in messages]
    rows = [(None, t.encode("utf-8"), "md.ticks.v1", 0, i, dt.datetime(2024, 3, 4), 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r["offset"]: r["reason"] for r in classify_messages(df).select("offset", "reason").collect()}
    for i, text in enumerate(texts):
        assert got[i] == python_reason(text.encode("utf-8")), text
    decoded = {r["offset"]: r for r in decode_ticks(df).ticks.collect()}
    for i, text in decoded.items():
        price = json.loads(texts[i])["priceData"]
        for field in ("open", "close", "high", "low", "volume"):
            raw = price.get(field)
            expected = 0.0 if raw is None else float(raw)
            assert decoded[i]["price_data"][field] == expected, texts[i]
