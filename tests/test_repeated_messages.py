"""Messages stored again, against a plain loop over the same table."""

import os

from datetime import datetime

from tickflow.plans import quality
from tickflow.plans.tables import repeated_message_counts
from tickflow.operators.decode import decode_ticks
from tickflow.schema import MESSAGE_SCHEMA
from tickflow.sources.tables import read_messages

from tests.conftest import data_root


def test_counts_equal_a_loop_over_all_messages(spark):
    folder = os.path.join(data_root(), "sf0.001")
    messages = read_messages(spark, folder)
    volumes = {(r["partition"], r["offset"]): abs(r["price_data"]["volume"]) for r in decode_ticks(messages).ticks.collect()}
    seen, expected = set(), {}
    for row in sorted(messages.collect(), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        own = expected.setdefault(row["partition"], [0, 0, 0, 0.0, 0.0])
        value = None if row["value"] is None else bytes(row["value"])
        volume, again = volumes.get((row["partition"], row["offset"])), value is not None and value in seen
        seen.add(value)
        own[0] += 1
        own[1] += again
        own[2] += again and volume is not None
        own[3] += volume or 0
        own[4] += (volume or 0) * again
    found = {row[0]: [*row[1:]] for row in repeated_message_counts(spark, folder).collect()}
    assert found == expected and sum(own[1] for own in expected.values()) > 0


def test_first_copy_by_time_then_partition_and_nulls(spark, capsys):
    tick = b'{"timestamp": "2024-01-01T00:00:00", "priceData": {"volume": -2}}'
    early, late = datetime(2024, 1, 1), datetime(2024, 1, 2)
    # Made-up messages: value, partition, offset and time.
    rows = [
        (tick, 0, 1, late), (tick, 1, 9, early), (tick, 1, 3, early), (tick, 2, 1, early),
        (b"same time", 1, 4, early), (b"same time", 0, 8, early),
        (b"no time", 0, 9, early), (b"no time", 2, 2, late), (b"no time", 2, 3, None),
        (b"", 0, 10, late), (b"", None, 5, late), (None, 1, 5, late), (None, 1, 6, late),
    ]
    messages = spark.createDataFrame([(None, value, "ticks", partition, offset, time, 0) for value, partition, offset, time in rows], MESSAGE_SCHEMA)
    counts = quality.repeated_message_counts(messages)
    counts.explain()
    assert "SortAggregate" not in capsys.readouterr().out  # copies combine without sorting all messages
    assert {row[0]: tuple(row[1:]) for row in counts.collect()} == {
        None: (1, 0, 0, 0.0, 0.0),
        0: (4, 3, 1, 2.0, 2.0),
        1: (5, 2, 1, 4.0, 2.0),
        2: (3, 2, 1, 2.0, 2.0),
    }
