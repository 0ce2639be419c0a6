import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql.utils import AnalysisException

from tickflow.operators.decode import classify_messages, classify_objects, decode_tick_arrays, decode_ticks, strict_decode_ticks
from tickflow.schema import MESSAGE_SCHEMA
from tickflow.sources.tables import read_messages

ARRIVAL = dt.datetime(2024, 1, 1, 9, 0, 1)
BASE = '{"symbol":"AAA","timestamp":"2024-01-01 09:00:00","priceData":{"open":10,"close":12,"high":13,"low":9,"volume":100}}'

# Made-up tick messages for the test: each variation of one valid message and its expected outcome.
MESSAGES = [
    (BASE, None),
    (BASE.replace('"close":12', '"close":"12.5"'), None),
    (BASE.replace('"close":12,', ''), None),
    (BASE.replace('"close":12', '"close":null'), None),
    (BASE.replace('"close":12', '"close":"abc"'), "bad_number"),
    (BASE.replace('"close":12', '"close":"NaN"'), "bad_number"),
    (BASE.replace('"close":12', '"close":""'), "bad_number"),
    (BASE.replace('"close":12', '"close":"1,200"'), "bad_number"),
    (BASE.replace('"close":12', '"close":true'), "bad_number"),
    (BASE.replace('"close":12', '"close":1.25e2'), None),
    (BASE.replace('"volume":100', '"volume":-100'), None),
    (BASE.replace("2024-01-01 09:00:00", "junk"), None),
    ('{"symbol":"AAA","priceData":{"open":1}}', "missing_timestamp"),
    ('{"symbol":"AAA","timestamp":null,"priceData":{"open":1}}', "missing_timestamp"),
    ('{"symbol":"AAA","timestamp":"2024-01-01 09:00:00"}', "missing_price_data"),
    ('{"symbol":"AAA","timestamp":"2024-01-01 09:00:00","priceData":null}', "missing_price_data"),
    ('{"symbol":"AAA","timestamp":"2024-01-01 09:00:00","priceData":"x"}', "missing_price_data"),
    ('{"symbol":"AAA","priceData":"x"}', "missing_timestamp"),
    (BASE[:40], "bad_json"),
    ("", "empty_value"),
    ("  \t", "empty_value"),
    (None, "null_value"),
    ("heartbeat 12345", "bad_json"),
    ("{'symbol':'AAA'}", "bad_json"),
    (BASE.replace('"open":10', '"open":NaN'), "bad_json"),
    (BASE.replace('"symbol":"AAA",', '"symbol":"AAA","exchange":"X","seq":7,'), None),
    (BASE.replace('"symbol":"AAA",', ''), None),
    ("[" + BASE + "," + BASE + "]", "not_object"),
    ("42", "not_object"),
    ('{"timestamp":"2024-01-01 09:00:00","symbol":" aaa ","priceData":{"volume":5,"open":1}}', None),
]


def _messages(spark, values, start_offset=0):
    rows = [
        (None, None if v is None else v.encode("utf-8"), "md.ticks.v1", 0, start_offset + i, ARRIVAL, 1)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_reasons(spark):
    classified = classify_messages(_messages(spark, [m for m, _ in MESSAGES])).select("offset", "reason").collect()
    got = {r["offset"]: r["reason"] for r in classified}
    for i, (message, expected) in enumerate(MESSAGES):
        assert got[i] == expected, message


def test_decoded_fields(spark):
    decoded = decode_ticks(_messages(spark, [m for m, _ in MESSAGES]))
    rows = {r["offset"]: r for r in decoded.ticks.collect()}
    assert rows[0]["symbol"] == "AAA" and rows[0]["timestamp"] == "2024-01-01 09:00:00"
    assert rows[0]["price_data"].asDict() == {"open": 10.0, "close": 12.0, "high": 13.0, "low": 9.0, "volume": 100.0}
    assert rows[1]["price_data"]["close"] == 12.5
    assert rows[2]["price_data"]["close"] == 0.0
    assert rows[3]["price_data"]["close"] == 0.0
    assert rows[9]["price_data"]["close"] == 125.0
    assert rows[10]["price_data"]["volume"] == -100.0
    assert rows[11]["timestamp"] == "junk"
    assert rows[26]["symbol"] is None
    assert rows[29]["symbol"] == " aaa " and rows[29]["price_data"]["close"] == 0.0
    assert rows[0]["arrival_time"] == ARRIVAL
    rejects = {r["offset"]: (r["reason"], r["value"]) for r in decoded.rejects.collect()}
    assert rejects[21] == ("null_value", None)
    assert rejects[19] == ("empty_value", "")
    assert set(rows) | set(rejects) == set(range(len(MESSAGES)))
    assert not set(rows) & set(rejects)


def test_strict_decode_fails_naming_the_message(spark):
    bad = _messages(spark, [BASE, BASE, "heartbeat 1"], start_offset=40)
    with pytest.raises(Exception) as failure:
        strict_decode_ticks(bad).count()
    assert "offset 42" in str(failure.value) and "bad_json" in str(failure.value)


def test_strict_decode_equals_decode_when_all_valid(spark):
    good = _messages(spark, [BASE, BASE.replace("AAA", "BBB")])
    assert sorted(strict_decode_ticks(good).collect()) == sorted(decode_ticks(good).ticks.drop("arrival_time").collect())


ARRAYS = [
    ("[" + BASE + "," + BASE.replace("AAA", "BBB") + "]", [(0, "AAA"), (1, "BBB")], []),
    ("[]", [], []),
    ("[ ]", [], []),
    ("[null, " + BASE + ", 5, \"x\"]", [(1, "AAA")], [(0, "null_element"), (2, "not_object"), (3, "not_object")]),
    ("[" + BASE.replace('"close":12', '"close":"abc"') + "]", [], [(0, "bad_number")]),
    (BASE, [], [(None, "not_array")]),
    ("[" + BASE, [], [(None, "bad_json")]),
    (None, [], [(None, "null_value")]),
    ("", [], [(None, "empty_value")]),
]


def test_array_messages(spark):
    decoded = decode_tick_arrays(_messages(spark, [m for m, _, _ in ARRAYS]))
    ticks = sorted((r["offset"], r["element_index"], r["symbol"]) for r in decoded.ticks.collect())
    rejects = sorted((r["offset"], r["element_index"] if r["element_index"] is not None else -1, r["reason"]) for r in decoded.rejects.collect())
    expected_ticks = sorted((i, e, s) for i, (_, good, _) in enumerate(ARRAYS) for e, s in good)
    expected_rejects = sorted(
        (i, -1 if e is None else e, reason) for i, (_, _, bad) in enumerate(ARRAYS) for e, reason in bad
    )
    assert ticks == expected_ticks
    assert rejects == expected_rejects


def test_valid_and_rejected_cover_every_message(spark, sf001):
    messages = read_messages(spark, sf001)
    decoded = decode_ticks(messages)
    keys = decoded.ticks.select("partition", "offset").unionByName(decoded.rejects.select("partition", "offset"))
    assert keys.count() == messages.count()
    assert keys.distinct().count() == messages.select("partition", "offset").distinct().count()


def test_repeated_messages_each_decode(spark):
    decoded = decode_ticks(_messages(spark, [BASE, BASE, BASE]))
    assert decoded.ticks.count() == 3


def test_unknown_table_fails_clearly(spark, scratch):
    with pytest.raises(AnalysisException):
        read_messages(spark, scratch).count()


def test_event_time_counts_are_observed(spark):
    from tickflow.operators.flatten import assign_event_time_counted

    rows = spark.createDataFrame([("A", "2024-01-01 09:00:00"), ("A", "junk"), (None, None)], "symbol string, timestamp string")
    observation = Observation()
    observed = assign_event_time_counted(rows, observation)
    assert observed.count() == 3
    assert observation.get == {"rows": 3, "null_event_time": 2}


def test_kafka_options():
    from tickflow.sources.streams import kafka_options

    options = kafka_options("broker:9092", "md.ticks.v1", max_offsets_per_trigger=1000, group_id="g", min_partitions=64)
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "md.ticks.v1",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "1000",
        "kafka.group.id": "g",
        "minPartitions": "64",
    }


def test_invalid_utf8_is_bad_json(spark):
    # Made-up corrupted bytes: a broken UTF-8 lead byte before and inside otherwise valid JSON.
    broken = [b"\xff\xfe" + BASE.encode("utf-8"), BASE.replace("AAA", "A\xc3").encode("latin-1")]
    rows = [(None, value, "md.ticks.v1", 0, i, ARRIVAL, 1) for i, value in enumerate(broken)]
    classified = classify_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).select("offset", "reason", "symbol")
    got = {r["offset"]: (r["reason"], r["symbol"]) for r in classified.collect()}
    # Undecodable bytes read as U+FFFD, as a UTF-8 string decoder reads them.
    assert got[0] == ("bad_json", None)
    assert got[1] == (None, "A\ufffd")


@pytest.mark.parametrize(
    "tail, reason",
    [("", None), (" \n", None), ("}", "bad_json"), ("{}", "bad_json"), (",{}", "bad_json"), ("] x", "bad_json"), (" x", "bad_json")],
)
def test_text_after_the_object_is_rejected(spark, tail, reason):
    text = '{"symbol":"A{","timestamp":"2024-03-04 09:00:00","priceData":{"open":1}}' + tail
    row = classify_objects(spark.createDataFrame([(text,)], "value string")).first()
    assert row["reason"] == reason


@pytest.mark.parametrize("number", ['"12\\n"', '"1e999"', '"-1e999"'])
def test_numbers_with_a_line_break_or_beyond_double_are_rejected(spark, number):
    text = '{"symbol":"A","timestamp":"2024-03-04 09:00:00","priceData":{"open":' + number + "}}"
    row = classify_objects(spark.createDataFrame([(text,)], "value string")).first()
    assert row["reason"] == "bad_number"
