"""Summaries of array messages and of symbol spellings, on made-up rows."""

import json

import pytest

from tickflow.plans import quality, tables
from tickflow.schema import MESSAGE_SCHEMA


def test_array_outcomes_count_every_message_and_element(spark):
    tick = {"symbol": "A", "timestamp": "2024-03-04 09:00:00", "priceData": {"close": 1}}
    late = {**tick, "timestamp": "soon"}
    bad = {**tick, "priceData": {"close": "abc"}}
    elements = [tick, late, bad, None, 7, {"symbol": "A"}, {"timestamp": "x"}]
    texts = [json.dumps(elements), "[]", "[ ]", None, " ", "[1", "{}", json.dumps([tick])]
    rows = [(None, None if text is None else text.encode(), "t", 0, at, None, 1) for at, text in enumerate(texts)]
    found = quality.array_outcome_counts(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert {(row["level"], row["outcome"]): row["total"] for row in found} == {
        ("message", "null_value"): 1,
        ("message", "empty_value"): 1,
        ("message", "bad_json"): 1,
        ("message", "not_array"): 1,
        ("message", "empty_array"): 2,
        ("message", "ok"): 2,
        ("element", "null_value"): 1,
        ("element", "not_object"): 1,
        ("element", "missing_timestamp"): 1,
        ("element", "missing_price_data"): 1,
        ("element", "bad_number"): 1,
        ("element", "ok_null_event_time"): 1,
        ("element", "ok"): 2,
    }


def test_spellings_of_one_instrument_are_grouped(spark):
    rows = [("a", "ÅB"), ("a", "ÅB"), ("b", "Åb"), ("b", "\tAB "), ("b", "ØB"), ("a", "OB"), ("a", "A.B"), ("a", None), ("b", "ÅB")]
    found = quality.symbol_variant_groups(spark.createDataFrame(rows, "feed string, symbol string")).collect()
    assert {tuple(row) for row in found} == {
        ("ÅB", "a", "ÅB", 2),
        ("ÅB", "b", "ÅB", 1),
        ("ÅB", "b", "Åb", 1),
        ("ÅB", "b", "\tAB ", 1),
    }


def test_an_unknown_analysis_fails_before_reading(spark):
    with pytest.raises(ValueError, match="simpleMovingAverage"):
        tables.analysis_entry_by_name(spark, "/no/such/folder", "median")
