"""Column expressions built only from Spark's built-in functions."""

from tickflow.functions.numbers import decimal_text_to_double, is_decimal_text
from tickflow.functions.report import double_text, report_line
from tickflow.functions.timestamps import parse_event_time, utc_date

__all__ = [
    "decimal_text_to_double",
    "double_text",
    "is_decimal_text",
    "parse_event_time",
    "report_line",
    "utc_date",
]
