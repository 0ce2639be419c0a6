"""Market reports built from ticks: candles, sessions, silences, daily movers, feed differences, activity.

All are aggregates that Spark combines before the shuffle, or window functions
over such aggregates, so a symbol with many ticks never meets in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.symbols import plain_symbol
from tickflow.functions.timestamps import utc_date
from tickflow.operators.windows import TUMBLING_LENGTH, windowed

#: Columns that put the ticks of the message topic in order.
MESSAGE_ORDER = ("event_time", "arrival_time", "partition", "offset")
#: Seconds without a tick after which a session ends and a symbol is silent. No shorter than a tumbling window.
GAP_SECONDS = 600
#: Bits of the sketches that count symbols: the standard error is 0.8%.
SKETCH_BITS = 14


def _priced(price: str) -> Column:
    """A price, null where it is 0.0, which stands for a missing one."""
    return F.when(F.col(price) != 0, F.col(price))


def price_candles(ticks: DataFrame, order: tuple[str, ...] = MESSAGE_ORDER) -> DataFrame:
    """First, highest, lowest and last price with volume and tick count, per symbol and 10-minute window.

    Prices of 0.0 are skipped, and a column without any other price is null.
    """
    place = F.struct(*order)
    first, last = (F.when(_priced(price).isNotNull(), place) for price in ("open", "close"))
    return windowed(
        ticks,
        {
            "open": F.min_by("open", first),
            "high": F.max(_priced("high")),
            "low": F.min(_priced("low")),
            "close": F.max_by("close", last),
            "total_volume": F.sum(F.abs("volume")),
            "tick_count": F.count(F.lit(1)),
        },
    )


def window_spans(ticks: DataFrame, time_col: str = "event_time") -> DataFrame:
    """The first and last tick of a symbol in every 10-minute window, with what ``sessions`` adds up.

    Ticks of one window are less than 10 minutes apart, so gaps only lie between windows.
    """
    return windowed(
        ticks,
        {
            "first": F.min(time_col),
            "last": F.max(time_col),
            "tick_count": F.count(F.lit(1)),
            "sum_close": F.sum("close"),
            "total_volume": F.sum(F.abs("volume")),
        },
        time_col,
        TUMBLING_LENGTH,
    )


def _seconds_between(earlier: Column, later: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def sessions(spans: DataFrame) -> DataFrame:
    """Trading sessions from ``window_spans``: a symbol's ticks less than 10 minutes apart share one."""
    in_order = Window.partitionBy("symbol").orderBy("first")
    begins = F.coalesce(_seconds_between(F.lag("last").over(in_order), F.col("first")) >= GAP_SECONDS, F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    found = numbered.groupBy("symbol", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("tick_count").alias("tick_count"),
        (F.sum("sum_close") / F.sum("tick_count")).alias("sma"),
        F.sum("total_volume").alias("total_volume"),
    )
    return found.drop("session")


def silences(spans: DataFrame, clock: Column) -> DataFrame:
    """``symbol, last_tick_time, alert_time, resumed_time`` of every symbol that sent nothing for 10 minutes.

    ``spans`` are ``window_spans`` by arrival time, and ``clock`` is how far time has come. A
    null symbol is none.
    """
    in_order = Window.partitionBy("symbol").orderBy("first")
    alert = F.timestamp_micros(F.unix_micros("last") + GAP_SECONDS * 1_000_000)
    gaps = spans.filter(F.col("symbol").isNotNull()).select(
        "symbol", F.col("last").alias("last_tick_time"), alert.alias("alert_time"), F.lead("first").over(in_order).alias("resumed_time")
    )
    silent = F.col("resumed_time").isNull() | (F.col("resumed_time") >= F.col("alert_time"))
    return gaps.filter(silent & (F.col("alert_time") <= clock))


def _with_prices(ticks: DataFrame, *prices: str) -> DataFrame:
    """Ticks with a symbol, an event time and finite prices above 0."""
    rows = ticks.filter(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
    for price in prices:
        rows = rows.filter((F.col(price) > 0) & (F.col(price) < float("inf")))
    return rows


def daily_top_movers(ticks: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` symbols that gained and lost most between each day's first open and last close.

    ``day, side, rank, symbol, first_open, last_close, change_pct``. Days are UTC dates. Of first ticks
    at the same time the smallest open counts, of last ones the largest close.
    """
    place = ("event_time", "arrival_time")
    days = (
        _with_prices(ticks, "open", "close")
        .groupBy(utc_date(F.col("event_time")).alias("day"), "symbol")
        .agg(F.min(F.struct(*place, "open"))["open"].alias("first_open"), F.max(F.struct(*place, "close"))["close"].alias("last_close"))
        .withColumn("change_pct", F.round(100 * (F.col("last_close") - F.col("first_open")) / F.col("first_open"), 4))
        .filter("change_pct != 0")
        .withColumn("side", F.when(F.col("change_pct") > 0, "gain").otherwise("loss"))
    )
    # Spark keeps the best rows of every task before it shuffles them.
    best = Window.partitionBy("day", "side").orderBy(F.desc(F.abs("change_pct")), "symbol")
    ranked = days.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("day", "side", "rank", "symbol", "first_open", "last_close", "change_pct")


def feed_price_differences(ticks: DataFrame, within_seconds: int = 60) -> DataFrame:
    """How far each feed's closes lie from what every other feed last reported, per instrument and pair of feeds.

    ``ticks`` has a ``feed``. A tick is compared with the other feed's latest one of at most
    ``within_seconds`` before, or at the same time. Symbols that differ by case, accents or outer white space are one instrument.

    Quotes are dealt out by instrument, feed and time bucket, to their own bucket and the next, and each
    tick looks for the last quote before it in its own bucket. So no pairs are formed but the result's, and
    the busiest instrument is spread over as many tasks as it has buckets.
    """
    micros = within_seconds * 1_000_000
    rows = _with_prices(ticks, "close").select(
        plain_symbol(F.col("symbol")).alias("instrument"), "feed", F.unix_micros("event_time").alias("at"), "arrival_time", "close"
    )
    bucket = F.floor(F.col("at") / micros)
    latest = F.struct(-F.unix_micros("arrival_time"), "close")
    quotes = rows.groupBy("instrument", "feed", "at").agg(F.min_by("close", latest).alias("quote"))
    feeds = quotes.groupBy("instrument").agg(F.collect_set("feed").alias("feeds"))
    asked = rows.join(feeds, "instrument").select("*", F.explode(F.array_except("feeds", F.array("feed"))).alias("other_feed"))
    asked = asked.select("instrument", "other_feed", bucket.alias("bucket"), "at", "feed", "close")
    told = quotes.withColumnRenamed("feed", "other_feed").select("*", F.explode(F.array(bucket, bucket + 1)).alias("bucket"))
    told = told.withColumn("said", F.struct("at", "quote")).drop("quote")
    before = Window.partitionBy("instrument", "other_feed", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    compared = (
        asked.unionByName(told, allowMissingColumns=True)
        .withColumn("other", F.last("said", ignorenulls=True).over(before))
        .filter(F.col("feed").isNotNull() & (F.col("at") - F.col("other.at") <= micros))
        .withColumn("difference", 100 * F.abs(F.col("close") - F.col("other.quote")) / F.col("other.quote"))
    )
    return compared.groupBy("instrument", "feed", "other_feed").agg(
        F.count(F.lit(1)).alias("compared_ticks"),
        F.avg("close").alias("mean_close"),
        F.avg("other.quote").alias("other_mean_close"),
        F.avg("difference").alias("mean_abs_diff_pct"),
        F.max("difference").alias("max_abs_diff_pct"),
    )


def daily_activity(ticks: DataFrame) -> DataFrame:
    """One summary per UTC day, ``day, tick_count, symbols``; the last is a sketch of the different symbols."""
    rows = ticks.filter(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("tick_count"), F.hll_sketch_agg("symbol", SKETCH_BITS).alias("symbols")
    )


def active_symbol_counts(summaries: DataFrame) -> DataFrame:
    """``period, period_start, tick_count, active_symbols`` per day, week and month, from ``daily_activity`` alone."""
    starts = {"day": F.col("day"), "week": F.trunc("day", "week"), "month": F.trunc("day", "month")}
    periods = [F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()]
    return (
        summaries.select("*", F.inline(F.array(*periods)))
        .groupBy("period", "period_start")
        .agg(F.sum("tick_count").alias("tick_count"), F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("active_symbols"))
    )


def moving_average_crossings(ticks: DataFrame, short_minutes: int = 10, long_minutes: int = 60) -> DataFrame:
    """The moments at which a symbol's short moving average crosses its long one.

    ``symbol, crossing_time, direction, short_sma, long_sma``. Both averages are taken every 5 minutes over
    the time before, in which every tick has equal weight. Moments without a tick in the short time are
    skipped, and so are those at which the averages differ by less than a millionth.
    """
    steps = windowed(_with_prices(ticks, "close"), {"total": F.sum("close"), "n": F.count(F.lit(1))}, length="5 minutes")
    ago = F.explode(F.sequence(F.lit(0), F.lit(long_minutes // 5 - 1))).alias("step")
    seen = steps.select("symbol", "window_end", "total", "n", ago)
    moment = F.timestamp_micros(F.unix_micros("window_end") + F.col("step") * F.lit(300_000_000).cast("long"))
    recent = F.col("step") < short_minutes // 5
    averages = seen.groupBy("symbol", moment.alias("crossing_time")).agg(
        (F.sum(F.when(recent, F.col("total"))) / F.sum(F.when(recent, F.col("n")))).alias("short_sma"),
        (F.sum("total") / F.sum("n")).alias("long_sma"),
    )
    apart = F.col("short_sma") - F.col("long_sma")
    in_order = Window.partitionBy("symbol").orderBy("crossing_time")
    sides = averages.filter(F.abs(apart) >= F.col("long_sma") / 1e6).withColumn("direction", F.when(apart > 0, "up").otherwise("down"))
    crossed = sides.withColumn("before", F.lag("direction").over(in_order)).filter("direction != before")
    return crossed.select("symbol", "crossing_time", "direction", "short_sma", "long_sma")


def filled_price_series(ticks: DataFrame) -> DataFrame:
    """One close per symbol and 10-minute window of each UTC day, with the close before where there are no ticks.

    ``symbol, window_start, window_end, close, tick_count, total_volume``. A day's series begin with the symbol's
    first window and end with the last window in which any symbol has a tick.
    """
    last = F.max(F.struct("event_time", "arrival_time", "close"))["close"]
    sums = {"close": last, "tick_count": F.count(F.lit(1)), "total_volume": F.sum(F.abs("volume"))}
    found = windowed(_with_prices(ticks, "close"), sums, length=TUMBLING_LENGTH)
    found = found.withColumn("day", utc_date(F.col("window_start"))).withColumn("at", F.unix_seconds("window_start"))
    ends = found.groupBy("day").agg((F.max("at") + GAP_SECONDS).alias("day_end"))
    following = F.lead("at").over(Window.partitionBy("symbol", "day").orderBy("at"))
    spans = found.withColumn("following", following).join(ends, "day")
    until = F.coalesce("following", "day_end") - GAP_SECONDS
    windows = spans.select("*", F.explode(F.sequence("at", until, F.lit(GAP_SECONDS))).alias("start"))
    own = F.col("start") == F.col("at")
    return windows.select(
        "symbol",
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + GAP_SECONDS).alias("window_end"),
        "close",
        F.when(own, F.col("tick_count")).otherwise(0).alias("tick_count"),
        F.when(own, F.col("total_volume")).otherwise(0.0).alias("total_volume"),
    )
