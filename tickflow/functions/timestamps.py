"""Event time from tick timestamp text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute:second; four-digit year, the other five one or two digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-M-d H:m:s`` text as a UTC instant, null where it does not parse.

    The whole text must match: fractions, a ``T`` separator, AM/PM, padding or
    trailing text give null. The date and time must exist (no 30 February, no
    hour 24, no second 60): Spark's strict datetime parser rejects them. An
    explicit ``+0000`` offset is appended before parsing, so the result does
    not depend on the session time zone.
    """
    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-M-d H:m:s Z")),
    ).otherwise(F.lit(None).cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
