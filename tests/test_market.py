"""Market reports equal plain loops over the same ticks."""

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_root
from tickflow.operators.decode import classify_messages, decode_tick_arrays
from tickflow.operators.flatten import flat_ticks
from tickflow.plans import market
from tickflow.schema import MESSAGE_SCHEMA, PRICE_FIELDS
from tickflow.sources.tables import read_landed_ticks, read_messages, read_table, read_ticks

TEN = dt.timedelta(minutes=10)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def messages(spark, folder):
    """Every record of the tick topic with what it decodes to."""
    rows = classify_messages(read_messages(spark, folder))
    return flat_ticks(rows, "partition", "offset", "arrival_time", "reason", "value").collect()


@pytest.fixture(scope="module")
def message_ticks(messages):
    return [m for m in messages if m["reason"] is None and m["event_time"] is not None]


def window(time):
    start = time.replace(minute=time.minute // 10 * 10, second=0, microsecond=0)
    return start, start + TEN


def plain(frame):
    return [tuple(row) for row in frame.collect()]


def groups_of(rows, key):
    found = defaultdict(list)
    for row in rows:
        found[key(row)].append(row)
    return found


def test_price_candles(spark, folder, message_ticks):
    expected = []
    for (start, end, symbol), ticks in groups_of(message_ticks, lambda t: (*window(t["event_time"]), t["symbol"])).items():
        ticks.sort(key=lambda t: (t["event_time"], t["arrival_time"], t["partition"], t["offset"]))
        price = {field: [t[field] for t in ticks if t[field] != 0] or [None] for field in PRICE_FIELDS[:4]}
        high = None if price["high"] == [None] else max(price["high"])
        low = None if price["low"] == [None] else min(price["low"])
        volume = sum(abs(t["volume"]) for t in ticks)
        expected.append((start, end, symbol, price["open"][0], high, low, price["close"][-1], volume, len(ticks)))
    assert_same_rows(plain(market.price_candles_job(spark, folder)), expected)


def test_trading_sessions(spark, folder, message_ticks):
    expected = []
    for symbol, ticks in groups_of(message_ticks, lambda t: t["symbol"]).items():
        ticks.sort(key=lambda t: t["event_time"])
        starts = [0, *(i for i, (a, b) in enumerate(pairwise(ticks), 1) if b["event_time"] - a["event_time"] >= TEN), len(ticks)]
        for own in (ticks[a:b] for a, b in pairwise(starts)):
            mean = sum(t["close"] for t in own) / len(own)
            expected.append((symbol, own[0]["event_time"], own[-1]["event_time"], len(own), mean, sum(abs(t["volume"]) for t in own)))
    assert_same_rows(plain(market.trading_sessions_job(spark, folder)), expected)


def test_silent_symbols(spark, folder, messages, scratch):
    clock, expected = max(m["arrival_time"] for m in messages), []
    ticks = [m for m in messages if m["reason"] is None and m["symbol"] is not None]
    for symbol, own in groups_of(ticks, lambda t: t["symbol"]).items():
        times = sorted(t["arrival_time"] for t in own)
        for last, following in pairwise([*times, None]):
            if last + TEN <= clock and (following is None or following - last >= TEN):
                expected.append((symbol, last, last + TEN, following))
    assert_same_rows(plain(market.silent_symbol_alerts(spark, folder, scratch)), expected)
    alerts = spark.read.parquet(f"{scratch}/alerts").select("symbol", "last_tick_time", "alert_time", "resumed_time")
    assert_same_rows(plain(alerts), expected)


def test_ticks_count_once(spark, folder, messages, message_ticks):
    in_time = [t for t in message_ticks if t["arrival_time"] - t["event_time"] <= dt.timedelta(hours=48)]
    raw = {(r["partition"], r["offset"], r["timestamp"]): bytes(r["value"] or b"") for r in read_messages(spark, folder).collect()}
    expected = []
    for (start, end, symbol), ticks in groups_of(in_time, lambda t: (*window(t["event_time"]), t["symbol"])).items():
        different = {raw[t["partition"], t["offset"], t["arrival_time"]]: abs(t["volume"]) for t in ticks}
        expected.append((start, end, symbol, len(different), len(ticks) - len(different), sum(different.values())))
    assert_same_rows(plain(market.once_only_volume_job(spark, folder)), expected)


def test_merged_history(spark, folder):
    found = market.merged_tick_history(spark, folder)
    arrays = read_table(spark, folder, "tick_array_messages", MESSAGE_SCHEMA)
    landed = read_landed_ticks(spark, folder).filter("timestamp is not null and priceData is not null")
    sources = [
        classify_messages(read_messages(spark, folder)).filter("reason is null"),
        decode_tick_arrays(arrays).ticks,
        landed.withColumnRenamed("priceData", "price_data"),
    ]
    copies = defaultdict(lambda: [0, 0, 0])
    for number, rows in enumerate(sources):
        timed = flat_ticks(rows, "timestamp", F.col("price_data.volume").alias("signed")).collect()
        for t in timed:
            prices = [(t[f] or 0.0) + 0.0 for f in PRICE_FIELDS[:4]] + [(t["signed"] or 0.0) + 0.0]
            copies[t["symbol"], t["event_time"], None if t["event_time"] else t["timestamp"], *prices][number] += 1
    assert_same_rows(plain(found), [(*tick, *counts) for tick, counts in copies.items()])


def test_daily_top_movers(spark, folder):
    ticks = [t for t in read_ticks(spark, folder).collect() if t["symbol"] is not None and t["event_time"] and t["open"] > 0 < t["close"]]
    days, expected = defaultdict(list), []
    for (day, symbol), own in groups_of(ticks, lambda t: (t["event_time"].date(), t["symbol"])).items():
        first = min((t["event_time"], t["arrival_time"], t["open"]) for t in own)[2]
        last = max((t["event_time"], t["arrival_time"], t["close"]) for t in own)[2]
        change = float(Decimal(repr(100 * (last - first) / first)).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        if change:
            days[day, "gain" if change > 0 else "loss"].append((-abs(change), symbol, first, last, change))
    for (day, side), movers in days.items():
        expected += [(day, side, rank, symbol, *rest) for rank, (_, symbol, *rest) in enumerate(sorted(movers)[:10], 1)]
    assert_same_rows(plain(market.daily_top_movers(spark, folder)), expected)


def bare(symbol):
    return "".join(c for c in unicodedata.normalize("NFD", symbol.strip().upper()) if unicodedata.category(c) != "Mn")


def test_feed_price_differences(spark, folder):
    ticks = [t for t in read_table(spark, folder, "feed_ticks").collect() if t["symbol"] is not None and t["event_time"] and t["close"] > 0]
    compared, minute = defaultdict(list), dt.timedelta(seconds=60)
    for instrument, own in groups_of(ticks, lambda t: bare(t["symbol"])).items():
        for t in own:
            for feed in {o["feed"] for o in own} - {t["feed"]}:
                near = [o for o in own if o["feed"] == feed and dt.timedelta(0) <= t["event_time"] - o["event_time"] <= minute]
                if near:
                    latest = max(near, key=lambda o: (o["event_time"], o["arrival_time"], -o["close"]))
                    compared[instrument, t["feed"], feed].append((t["close"], latest["close"]))
    expected = []
    for key, pairs in compared.items():
        off = [100 * abs(a - b) / b for a, b in pairs]
        n = len(pairs)
        expected.append((*key, n, sum(a for a, _ in pairs) / n, sum(b for _, b in pairs) / n, sum(off) / n, max(off)))
    assert_same_rows(plain(market.feed_price_differences(spark, folder)), expected)


def test_active_symbols(spark, folder):
    ticks = [(t["event_time"].date(), t["symbol"]) for t in read_ticks(spark, folder).collect() if t["symbol"] is not None and t["event_time"]]
    counts, symbols = Counter(), defaultdict(set)
    for day, symbol in ticks:
        for period in [("day", day), ("week", day - dt.timedelta(day.weekday())), ("month", day.replace(day=1))]:
            counts[period] += 1
            symbols[period].add(symbol)
    found = {(row[0], row[1]): row[2:] for row in plain(market.active_symbol_counts(spark, folder))}
    assert {period: n for period, (n, _) in found.items()} == counts
    assert all(abs(n - len(symbols[period])) <= -(-len(symbols[period]) // 20) for period, (_, n) in found.items())


def priced_ticks(spark, folder):
    return [t for t in read_ticks(spark, folder).collect() if t["symbol"] is not None and t["event_time"] and t["close"] > 0]


def test_moving_average_crossings(spark, folder):
    expected, five = [], dt.timedelta(minutes=5)
    for symbol, own in groups_of(priced_ticks(spark, folder), lambda t: t["symbol"]).items():
        starts = {t["event_time"].replace(minute=t["event_time"].minute // 5 * 5, second=0, microsecond=0) for t in own}
        side = None
        for moment in sorted({start + n * five for start in starts for n in (1, 2)}):
            closes = [[t["close"] for t in own if moment - k * five <= t["event_time"] < moment] for k in (2, 12)]
            short, long = (sum(c) / len(c) for c in closes)
            if abs(short - long) >= long / 1e6:
                now = "up" if short > long else "down"
                if side not in (None, now):
                    expected.append((symbol, moment, now, short, long))
                side = now
    assert_same_rows(plain(market.moving_average_crossings(spark, folder)), expected)


def test_filled_price_series(spark, folder):
    windows = groups_of(priced_ticks(spark, folder), lambda t: (t["symbol"], window(t["event_time"])[0]))
    ends, begins, expected = {}, {}, []
    for symbol, start in windows:
        day = start.date()
        ends[day] = max(ends.get(day, start), start)
        begins[symbol, day] = min(begins.get((symbol, day), start), start)
    for (symbol, day), start in begins.items():
        while start <= ends[day]:
            own = windows.get((symbol, start), [])
            if own:
                close = max((t["event_time"], t["arrival_time"], t["close"]) for t in own)[2]
            expected.append((symbol, start, start + TEN, close, len(own), float(sum(abs(t["volume"]) for t in own))))
            start += TEN
    assert_same_rows(plain(market.filled_price_series(spark, folder)), expected)


def append(spark, rows, folder):
    rows.write.mode("append").parquet(f"{folder}/tick_messages.parquet")


@pytest.mark.parametrize("job", ["price_candles_job", "trading_sessions_job", "silent_symbol_alerts", "once_only_volume_job"])
def test_a_job_resumes_in_its_run_folder(spark, sf001, scratch, job):
    """Two calls, with more messages before the second, end like one over everything, and read nothing twice."""
    every = read_messages(spark, sf001).filter("partition < 3").persist()
    early = F.col("timestamp") < F.lit("2024-03-08")
    append(spark, every.filter(early), f"{scratch}/in")
    getattr(market, job)(spark, f"{scratch}/in", f"{scratch}/run")
    append(spark, every.filter(~early), f"{scratch}/in")
    resumed = plain(getattr(market, job)(spark, f"{scratch}/in", f"{scratch}/run"))
    assert spark.read.parquet(f"{scratch}/run/classified").count() == every.count()
    assert_same_rows(resumed, plain(getattr(market, job)(spark, f"{scratch}/in")))
