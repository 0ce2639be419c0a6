"""Numbers that arrive as JSON numbers or as quoted decimal text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_decimal_text(text: Column) -> Column:
    """True where ``text`` spells a decimal number that a double can hold; null stays null.

    Spark's string-to-double cast is more lenient (it trims blanks and reads
    ``NaN``, ``inf`` or a ``d`` suffix), so the text is checked first.
    """
    return text.rlike(DECIMAL_TEXT_PATTERN) & (F.abs(text.try_cast("double")) < F.lit(float("inf")))


def decimal_text_to_double(text: Column, absent: float = 0.0) -> Column:
    """The double a valid decimal text spells, ``absent`` where the text is null.

    Callers reject rows whose text is not null and not decimal; for those this
    returns null.
    """
    return (
        F.when(text.isNull(), F.lit(absent))
        .when(is_decimal_text(text), text.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
