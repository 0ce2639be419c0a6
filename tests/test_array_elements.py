"""Array messages decode like their elements alone, whatever else the array holds."""

import datetime as dt
import json
import random

import pytest

from tickflow.operators.decode import classify_array_messages, classify_messages
from tickflow.schema import MESSAGE_SCHEMA

PRICE = '{"open": 1.5, "close": "2.0", "high": 3, "low": 1e0, "volume": -4}'
GOOD = '{"symbol": "AB", "timestamp": "2024-03-04 10:00:00", "priceData": %s}' % PRICE
# Made-up elements, many of them broken on purpose.
ELEMENTS = [
    GOOD,
    '{"symbol": "old", "symbol": "new", "timestamp": "2024-03-04 10:00:00", "priceData": %s}' % PRICE,
    '{"timestamp": "t", "priceData": {"open": 1, "open": 2}}',
    '{"timestamp": "t", "priceData": {"open": "1,200"}}',
    '{"timestamp": "t", "priceData": "none"}',
    '{"symbol": "a\\"b, {[", "timestamp": "é\\u00e9\\\\", "priceData": {}}',
    '{"priceData": {}}',
    '{"timestamp": "t"}',
    "{}",
    json.dumps(GOOD),
    '"null"',
    '"a, \\"b\\" \\\\"',
    '""',
    "null",
    "7",
    "-1.50",
    "true",
    "[%s]" % GOOD,
    "[]",
]


def records(spark, values):
    when = dt.datetime(2024, 3, 4, 10)
    return spark.createDataFrame([(None, bytearray(v.encode()), "t", 0, n, when, 1) for n, v in enumerate(values)], MESSAGE_SCHEMA)


def test_elements_decode_as_they_would_alone(spark):
    alone = {row["offset"]: row for row in classify_messages(records(spark, ELEMENTS)).collect()}
    choice = random.Random(5)
    picked = [[choice.randrange(len(ELEMENTS)) for _ in range(choice.randrange(1, 9))] for _ in range(150)]
    arrays = ["[" + choice.choice([",", " , ", ",\n"]).join(ELEMENTS[i] for i in row) + "]" for row in picked]
    found = classify_array_messages(records(spark, arrays)).collect()
    assert len(found) == sum(map(len, picked))
    for row in found:
        number = picked[row["offset"]][row["element_index"]]
        expected = alone[number]
        reason = "null_element" if ELEMENTS[number] == "null" else expected["reason"]
        assert row["reason"] == reason, ELEMENTS[number]
        assert json.loads(row["value"]) == json.loads(ELEMENTS[number])
        if reason is None:
            assert (row["symbol"], row["timestamp"], row["price_data"]) == (expected["symbol"], expected["timestamp"], expected["price_data"])


@pytest.mark.parametrize(
    "text, reason",
    [
        ("", "empty_value"),
        (" \n", "empty_value"),
        ("null", "not_array"),
        (GOOD, "not_array"),
        ('"[1]"', "not_array"),
        ("5", "not_array"),
        (f"[{GOOD}", "bad_json"),
        (f"[{GOOD},]", "bad_json"),
        (f"[{GOOD}][1]", "bad_json"),
        (f"[{GOOD}],[1]", "bad_json"),
        ("beat", "bad_json"),
    ],
)
def test_messages_that_are_no_array(spark, text, reason):
    assert [row["reason"] for row in classify_array_messages(records(spark, [text])).collect()] == [reason]
