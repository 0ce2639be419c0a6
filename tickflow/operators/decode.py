"""Decode JSON tick messages into nested tick rows, setting bad ones aside.

A message is classified once, in a single projection: Spark's JSON reader parses
the object with every price field read as text, so quoted numbers, exponent
forms and junk can be told apart without a Python UDF. The rare messages the
reader cannot map to a tick object are re-parsed as a VARIANT only to name
the reason (broken JSON versus valid JSON of the wrong shape).

Rejection reasons, in the order they are tested:

``null_value``          the message value is null
``empty_value``         the value is empty or only white space
``bad_json``            the value is not one JSON value (truncated, plain text, or
                        with more text after it)
``not_object``          valid JSON, but not one object (an array, a number, ...)
``missing_timestamp``   ``timestamp`` is absent or null
``missing_price_data``  ``priceData`` is absent, null or not an object
``bad_number``          a price field holds something other than a number,
                        a decimal-number string or null

Array messages add ``not_array`` (valid JSON that is not an array) and, per
element, ``null_element``; the other element reasons are those of one object.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.numbers import decimal_text_to_double, is_decimal_text
from tickflow.schema import PRICE_FIELDS

REJECT_REASONS = (
    "null_value",
    "empty_value",
    "bad_json",
    "not_object",
    "missing_timestamp",
    "missing_price_data",
    "bad_number",
)
ARRAY_REJECT_REASONS = REJECT_REASONS[:3] + ("not_array", "null_element") + REJECT_REASONS[3:]

_CORRUPT = "_corrupt_record"

# Every price field is read as text: JSON numbers come back as their digits and
# strings as their content, so one rule validates both.
_OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("priceData", T.StructType([T.StructField(f, T.StringType()) for f in PRICE_FIELDS])),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

# Strict JSON: no single quotes, no bare NaN or Infinity.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

PRICE_DATA_TYPE = T.StructType([T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS])


@dataclass(frozen=True)
class Decoded:
    """Valid rows and the rows set aside, both lazy views of one classified input."""

    ticks: DataFrame
    rejects: DataFrame


def message_text(messages: DataFrame, *extra: str) -> DataFrame:
    """Kafka-shaped records with key and value as UTF-8 text.

    Columns: partition, offset, topic, key, value, arrival_time (the record
    timestamp), and any ``extra`` ones. Null values stay null and empty values become empty text.
    """
    return messages.select(
        *extra,
        "partition",
        "offset",
        "topic",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_time"),
    )


def _blank(text: Column) -> Column:
    return text.rlike(r"^\s*$")


# An object with at most one object inside and no other braces, as nearly all messages are.
_PLAIN_OBJECT = r"^\s*\{[^{}]*(?:\{[^{}]*\}[^{}]*)?\}\s*\z"


def _one_value(text: Column) -> Column:
    """Whether ``text`` is one JSON value with nothing after it.

    Spark's JSON readers stop after the first value, so ``{...}{...}`` would pass
    as one object. As the first of two elements, a text with more in it breaks the array.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _JSON_OPTIONS)
    return text.rlike(_PLAIN_OBJECT) | F.coalesce(F.size(elements) == 2, F.lit(False))


def _object_reason(text: Column, parsed: Column) -> Column:
    """Reason a JSON text is not a valid tick object, null when it is valid."""
    price = parsed.getField("priceData")
    bad_number = reduce(
        lambda a, b: a | b,
        [price.getField(f).isNotNull() & ~is_decimal_text(price.getField(f)) for f in PRICE_FIELDS],
    )
    variant = F.try_parse_json(text)
    unreadable = (
        F.when(variant.isNull(), F.lit("bad_json"))
        .when(~text.rlike(r"^\s*\{"), F.lit("not_object"))
        .when(F.try_variant_get(variant, "$.timestamp", "string").isNull(), F.lit("missing_timestamp"))
        .otherwise(F.lit("missing_price_data"))
    )
    # The JSON reader returns a null struct only for empty or blank text, so
    # the blank check runs on those rows alone.
    return (
        F.when(text.isNull(), F.lit("null_value"))
        .when(parsed.isNull(), F.when(_blank(text), F.lit("empty_value")).otherwise(F.lit("bad_json")))
        .when(~_one_value(text), F.lit("bad_json"))
        .when(parsed.getField(_CORRUPT).isNotNull(), unreadable)
        .when(parsed.getField("timestamp").isNull(), F.lit("missing_timestamp"))
        .when(price.isNull(), F.lit("missing_price_data"))
        .when(bad_number, F.lit("bad_number"))
    )


def _price_data(parsed: Column) -> Column:
    price = parsed.getField("priceData")
    return F.struct(*[decimal_text_to_double(price.getField(f)).alias(f) for f in PRICE_FIELDS])


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` so that each is evaluated once per row, however it is filtered later.

    Catalyst pushes a filter below the projection it reads from by
    substituting the projected expressions into the predicate; for a JSON
    parse that means parsing again for every reference. The columns are
    therefore produced by a one-row generator (``inline`` of a one-element
    array), which a filter on them cannot be pushed through.
    """
    fenced = F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()])))
    return df.select(*[c for c in df.columns if c not in columns], fenced)


def classify_objects(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``reason``, ``symbol``, ``timestamp`` and ``price_data`` for a JSON text column.

    ``reason`` is null for a valid tick object; the decoded fields are only
    meaningful on those rows. Other columns pass through. The text is parsed
    once per row.
    """
    parsed_col = "_parsed"
    parsed_rows = df.withColumn(parsed_col, F.from_json(F.col(text_col), _OBJECT_SCHEMA, _JSON_OPTIONS))
    parsed = F.col(parsed_col)
    classified = computed_once(
        parsed_rows,
        {
            "reason": _object_reason(F.col(text_col), parsed),
            "symbol": parsed.getField("symbol"),
            "timestamp": parsed.getField("timestamp"),
            "price_data": _price_data(parsed),
        },
    )
    return classified.drop(parsed_col)


def classify_messages(messages: DataFrame, *extra: str) -> DataFrame:
    """Classify raw Kafka-shaped records (binary value) as one tick object each, with any ``extra`` columns."""
    return classify_objects(message_text(messages, *extra), "value")


def decode_ticks(messages: DataFrame) -> Decoded:
    """Decode one-object-per-message records into nested ticks and rejects.

    ticks:   partition, offset, symbol, timestamp, price_data, arrival_time
    rejects: partition, offset, reason, value
    Symbols are kept exactly (no trimming or case change); absent or null
    prices decode as 0.0; unknown fields are ignored.
    """
    classified = classify_messages(messages)
    ticks = classified.where(F.col("reason").isNull()).select(
        "partition", "offset", "symbol", "timestamp", "price_data", "arrival_time"
    )
    rejects = classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
    return Decoded(ticks, rejects)


def strict_decode_ticks(messages: DataFrame) -> DataFrame:
    """Decode in fail mode: the first invalid message stops the job.

    The error names the partition, offset and reason of the message. When all
    messages are valid the rows equal ``decode_ticks(...).ticks``.
    """
    classified = classify_messages(messages)
    failure = F.raise_error(
        F.concat(
            F.lit("undecodable tick message at partition "),
            F.col("partition").cast("string"),
            F.lit(" offset "),
            F.col("offset").cast("string"),
            F.lit(": "),
            F.col("reason"),
        )
    )
    # A filter predicate is always evaluated, so the check survives column pruning.
    checked = classified.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failure.cast("boolean")))
    return checked.select("partition", "offset", "symbol", "timestamp", "price_data")


def _element_texts(array: Column) -> Column:
    """The JSON text of every element of a JSON array written without white space.

    The JSON reader gives objects as text and strings as their content. Only strings are
    shorter than in the array, by their quotes at least. If there are any, the
    array is walked through to find them.
    """
    read = F.transform(F.from_json(array, "array<string>", _JSON_OPTIONS), lambda element: F.coalesce(element, F.lit("null")))

    def step(walked: Column, element: Column) -> Column:
        rest = walked["rest"]
        own = F.when(rest.startswith('"'), F.regexp_extract(rest, r'^"(?:[^"\\]|\\.)*+"', 0)).otherwise(element)
        return F.struct(F.substring(rest, F.length(own) + 2, F.length(rest)).alias("rest"), F.concat(walked["texts"], F.array(own)).alias("texts"))

    start = F.struct(F.substring(array, F.lit(2), F.length(array)).alias("rest"), F.array().cast("array<string>").alias("texts"))
    no_strings = F.length(F.array_join(read, ",")) + 2 == F.length(array)
    return F.when(no_strings, read).otherwise(F.aggregate(read, start, step, lambda walked: walked["texts"]))


def classify_array_messages(messages: DataFrame) -> DataFrame:
    """Classify array records: one row per message that is not a valid array, plus
    one row per element of each valid array.

    Columns: partition, offset, element_index (null on message rows), reason,
    value (message text, or the element's JSON on element rows), symbol,
    timestamp, price_data, arrival_time. An empty array yields no row.

    One outer explode emits either a message's elements (with their positions)
    or one row carrying its reject reason; there is no union of separate scans.
    Each element's text is then classified by the one-object rules, so a bad
    element never costs its neighbours.
    """
    value, whole = F.col("value"), F.col("_whole")
    # As the first of two elements, a message with more text after its first value breaks the array.
    pair = F.from_json(F.concat(F.lit("["), value, F.lit(",0]")), "array<string>", _JSON_OPTIONS)
    text = computed_once(message_text(messages), {"_whole": F.when(F.size(pair) == 2, pair[0])})
    # Only an array, not a string that looks like one, can begin the text with a bracket.
    is_array = whole.startswith("[") & value.rlike(r"^\s*\[")
    # Blank text is also unparseable, so the whitespace check runs only on rows that failed to parse.
    message_reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(whole.isNull() & ~value.rlike(r"^\s*null\s*$"), F.when(_blank(value), F.lit("empty_value")).otherwise(F.lit("bad_json")))
        .when(is_array, F.lit(None))
        .otherwise(F.lit("not_array"))
    )
    elements = F.when(is_array, _element_texts(whole))
    # posexplode_outer gives a valid array one row per element; an invalid
    # message (null array) and an empty array each give one row of nulls,
    # and only the invalid message's row is kept.
    exploded = text.withColumn("message_reason", message_reason).select(
        "partition",
        "offset",
        "arrival_time",
        "value",
        "message_reason",
        F.posexplode_outer(F.when(F.col("message_reason").isNull(), elements)).alias("element_index", "_element"),
    )
    rows = exploded.where(F.col("message_reason").isNotNull() | F.col("element_index").isNotNull()).select(
        "partition",
        "offset",
        "arrival_time",
        "value",
        "message_reason",
        "element_index",
        F.col("_element").alias("element_json"),
    )
    classified = classify_objects(rows, "element_json")
    element_json = F.col("element_json")
    return classified.select(
        "partition",
        "offset",
        F.col("element_index").cast("int").alias("element_index"),
        F.coalesce(
            F.col("message_reason"),
            F.when(element_json == "null", F.lit("null_element")).otherwise(F.col("reason")),
        ).alias("reason"),
        F.when(F.col("message_reason").isNotNull(), value).otherwise(element_json).alias("value"),
        "symbol",
        "timestamp",
        "price_data",
        "arrival_time",
    )


def decode_tick_arrays(messages: DataFrame) -> Decoded:
    """Decode array records into one nested tick per valid object element.

    ticks:   partition, offset, element_index, symbol, timestamp, price_data, arrival_time
    rejects: partition, offset, element_index, reason, value
    """
    classified = classify_array_messages(messages)
    ticks = classified.where(F.col("reason").isNull()).select(
        "partition", "offset", "element_index", "symbol", "timestamp", "price_data", "arrival_time"
    )
    rejects = classified.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "element_index", "reason", "value"
    )
    return Decoded(ticks, rejects)
