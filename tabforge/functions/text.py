"""Text measures used by the profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def word_count(column: str | Column) -> Column:
    """Pieces when splitting on every single space; empty pieces count.

    ``''`` has one word and ``'a  b '`` has four. NULL stays NULL.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.isNotNull(), F.size(F.split(c, " ", -1)))


def char_length(column: str | Column) -> Column:
    """Length in Unicode code points, not bytes."""
    c = F.col(column) if isinstance(column, str) else column
    return F.char_length(c)


def _without_exponent(text: Column) -> Column:
    """The same number in plain decimal notation, for text such as ``-1.25E7``."""
    part = lambda i: F.regexp_extract(text, "^(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)$", i)
    digits, power = F.concat(part(2), F.regexp_replace(part(3), "^0$", "")), part(4).cast("int")
    fraction = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(F.rpad(digits, power + 1, F.lit("0")), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.concat(part(1), F.when(power < 0, small).otherwise(large))


def plain_text(column: Column, kind: T.DataType) -> Column:
    """Text of a value of type ``kind``, the same for equal values.

    Fractional numbers are written without an exponent and with a digit after
    the point, timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``.
    """
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        text = (column + F.lit(0.0).cast(kind)).cast("string")  # negative zero becomes zero
        return F.when(text.contains("E"), _without_exponent(text)).otherwise(text)
    text = column.cast("string")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))
    return text
