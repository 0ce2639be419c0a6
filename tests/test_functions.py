import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickflow.functions import double_text, is_decimal_text, parse_event_time, report_line, utc_date

UTC = dt.timezone.utc


def _utc(*args):
    return dt.datetime(*args)


EVENT_TIMES = [
    ("2024-01-01 09:05:00", _utc(2024, 1, 1, 9, 5, 0)),
    ("2024-1-5 9:05:00", _utc(2024, 1, 5, 9, 5, 0)),
    ("2024-3-4 9:5:7", _utc(2024, 3, 4, 9, 5, 7)),
    ("2024-01-01 00:30:00", _utc(2024, 1, 1, 0, 30, 0)),
    ("2024-01-01 12:30:00", _utc(2024, 1, 1, 12, 30, 0)),
    ("2024-01-01 13:30:00", _utc(2024, 1, 1, 13, 30, 0)),
    ("2024-02-29 23:59:59", _utc(2024, 2, 29, 23, 59, 59)),
    ("2024-02-30 09:00:00", None),
    ("2023-02-29 09:00:00", None),
    ("2024-01-01 09:00:00.123", None),
    ("2024-01-01T09:00:00", None),
    ("2024-01-01 09:00:00 PM", None),
    ("2024-01-01 24:00:00", None),
    ("2024-01-32 09:00:00", None),
    ("2024-01-01 09:60:00", None),
    ("2024-01-01 09:00:60", None),
    ("2024-13-01 09:00:00", None),
    (" 2024-01-01 09:00:00", None),
    ("2024-01-01 09:00:00 ", None),
    ("2024-01-01  09:00:00", None),
    ("1709543100", None),
    ("junk", None),
    ("", None),
    (None, None),
]


def test_parse_event_time(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(t,) for t, _ in EVENT_TIMES], "t string")
    got = {r["t"]: r["e"] for r in df.select("t", parse_event_time(F.col("t")).alias("e")).collect()}
    for text, expected in EVENT_TIMES:
        assert got[text] == expected, text


def test_parse_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-04 09:05:07",)], "t string")
    expr = F.unix_seconds(parse_event_time(F.col("t"))).alias("s")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = df.select(expr).first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == int(dt.datetime(2024, 3, 4, 9, 5, 7, tzinfo=UTC).timestamp())


def test_utc_date(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 23, 59, 59),)], "t timestamp")
    assert df.select(utc_date(F.col("t")).alias("d")).first()["d"] == dt.date(2024, 3, 4)


DECIMALS = {
    "1.5": True, "-2": True, "+3.25e-4": True, "1E5": True, "0": True, "12.000": True, "1.796900e+02": True,
    "abc": False, "NaN": False, "": False, "1,200": False, " 1.5": False, "1.5 ": False, "1.": False,
    ".5": False, "inf": False, "Infinity": False, "1d": False, "0x10": False, "true": False, "n/a": False,
    "{\"x\":1}": False,
}


def test_is_decimal_text(spark):
    df = spark.createDataFrame([(k,) for k in DECIMALS], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", is_decimal_text(F.col("t")).alias("ok")).collect()}
    assert got == DECIMALS


def java_text(value: float) -> str:
    """The shortest round-trip decimal in the JVM's layout, written independently for the test."""
    if value == 0:
        return "0.0"
    sign = "-" if value < 0 else ""
    magnitude = abs(value)
    if 1e-3 <= magnitude < 1e7:
        text = repr(magnitude)
        return sign + (text if "." in text else text + ".0")
    digits_tuple, exponent = Decimal(repr(magnitude)).normalize().as_tuple()[1:]
    digits = "".join(map(str, digits_tuple))
    power = len(digits) - 1 + exponent
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{power}"


FIXED = [175.0, 7.5, 2.5e9, 12345678.0, 5e-4, 0.0, -0.0, 1e7, 9999999.0, 0.001, 13.0, 2.0, -1.0, 98.0, 185.0]


def test_double_text_fixed(spark):
    df = spark.createDataFrame([(v,) for v in FIXED], "v double")
    got = [r["s"] for r in df.select(double_text(F.col("v")).alias("s")).collect()]
    assert got == [java_text(v) for v in FIXED]
    assert got[:6] == ["175.0", "7.5", "2.5E9", "1.2345678E7", "5.0E-4", "0.0"]


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.integers(min_value=-(2**53), max_value=2**53).map(float),
            st.integers(min_value=-10**9, max_value=10**9).map(lambda i: i / 100),
            st.integers(min_value=1, max_value=10**6).map(lambda i: i / 10**7),
        ),
        min_size=1,
        max_size=50,
    )
)
def test_double_text_matches_shortest_form(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["s"] for r in df.select(double_text(F.col("v")).alias("s")).collect()]
    assert got == [java_text(v) for v in values]


def test_report_line(spark):
    df = spark.createDataFrame([("AAA", 13.0), (None, 2.5e9), (" b", 7.5)], "symbol string, v double")
    lines = [r["line"] for r in df.select(report_line("Volume", 10, F.col("symbol"), F.col("v")).alias("line")).collect()]
    assert lines == [
        "Volume for last 10 mins window ==>AAA = 13.0",
        "Volume for last 10 mins window ==>null = 2.5E9",
        "Volume for last 10 mins window ==> b = 7.5",
    ]
