"""Strict parsing of text columns into typed values.

Each parser is one SQL expression, so it runs inside whole-stage code
generation and can be registered as a named SQL function. A parser returns
NULL for text it rejects; the matching ``*_ok`` check is true when the input is
NULL or parsed, so a rejected value is never confused with a missing one.

Accepted text:

- integer: optional sign and digits after trimming spaces, within the target
  type's range ('1.0', '' and '300' for a tinyint are rejected);
- decimal: optional '-', digits, optionally '.' and digits, after trimming
  spaces ('N/A', '' and comma decimals are rejected);
- wall-clock time: exactly ``yyyy-MM-dd HH:mm:ss.`` plus 1 to 9 fraction digits,
  naming a real date and time. The result is a TIMESTAMP_NTZ cut (never
  rounded) to milliseconds or seconds; a zone-free type, so no session time
  zone or daylight-saving gap can move it.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The end of the text; "$" would also match before a final newline.
_END = "(?!(?s:.))"

INTEGER_TEXT = "^[+-]?[0-9]+" + _END
DECIMAL_TEXT = "^-?[0-9]+([.][0-9]+)?" + _END
WALLCLOCK_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,9}" + _END

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
TIMESTAMP_UNITS = {"timestamp_ms": "ms", "timestamp_s": "s"}
PARSE_KINDS = INTEGER_TYPES + ("double",) + tuple(TIMESTAMP_UNITS)


def quote(name: str) -> str:
    """Backtick-quote a column name for use inside a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def integer_sql(x: str, spark_type: str = "tinyint") -> str:
    if spark_type not in INTEGER_TYPES:
        raise ValueError(f"not an integer type: {spark_type}")
    return (
        f"CASE WHEN trim({x}) RLIKE '{INTEGER_TEXT}' "
        f"THEN try_cast(trim({x}) AS {spark_type.upper()}) END"
    )


def decimal_sql(x: str) -> str:
    return f"CASE WHEN trim({x}) RLIKE '{DECIMAL_TEXT}' THEN CAST(trim({x}) AS DOUBLE) END"


def wallclock_sql(x: str, unit: str = "ms") -> str:
    """SQL for a zone-free timestamp cut to ``unit`` ('ms' or 's').

    The regular expression fixes the exact shape; the first 23 (or 19)
    characters are then cast to TIMESTAMP_NTZ, which keeps at most three (or
    no) fraction digits, so the value is cut, never rounded. The cast yields
    NULL for impossible dates and times; year 0000 is rejected explicitly.
    """
    if unit not in ("ms", "s"):
        raise ValueError(f"unit must be 'ms' or 's', not {unit!r}")
    width = 23 if unit == "ms" else 19
    return (
        f"CASE WHEN {x} RLIKE '{WALLCLOCK_TEXT}' AND substr({x}, 1, 4) <> '0000' "
        f"THEN try_cast(substr({x}, 1, {width}) AS TIMESTAMP_NTZ) END"
    )


def parse_sql(x: str, kind: str) -> str:
    """SQL that parses expression ``x`` as ``kind`` (see ``PARSE_KINDS``)."""
    if kind in INTEGER_TYPES:
        return integer_sql(x, kind)
    if kind == "double":
        return decimal_sql(x)
    if kind in TIMESTAMP_UNITS:
        return wallclock_sql(x, TIMESTAMP_UNITS[kind])
    raise ValueError(f"unknown parse kind {kind!r}; expected one of {PARSE_KINDS}")


def parse(column: str, kind: str) -> Column:
    """Parsed value of text column ``column``; NULL when it does not parse."""
    return F.expr(parse_sql(quote(column), kind))


def parses(column: str, kind: str) -> Column:
    """True when ``column`` is NULL or parses as ``kind``."""
    return F.col(column).isNull() | parse(column, kind).isNotNull()


def respelled(column: str, kind: str) -> Column:
    """The text of ``column`` with a known variant spelling put right; others stay.

    Empty text and 'N/A' become null, decimal commas before two digits points,
    and integers lose a fraction of zeros. Wall-clock times may have a 'T' for
    the space and lack their fraction.
    """
    text = F.col(quote(column))
    if kind in INTEGER_TYPES:
        fixed = F.regexp_replace(F.trim(text), "^([+-]?[0-9]+)[.]0+" + _END, "$1")
    elif kind == "double":
        fixed = F.regexp_replace(F.trim(text), "^(-?[0-9]+),([0-9]{2})" + _END, "$1.$2")
    else:
        day, time = "[0-9]{4}-[0-9]{2}-[0-9]{2}", "[0-9]{2}:[0-9]{2}:[0-9]{2}"
        whole = F.regexp_replace(text, f"^({day})[ T]({time}){_END}", "$1 $2.0")
        fixed = F.regexp_replace(whole, f"^({day})T({time}[.][0-9]{{1,9}}){_END}", "$1 $2")
    return F.when(~F.trim(text).isin("", "N/A"), fixed)


def clean_category(column: str) -> Column:
    """Trim spaces and lower-case (Unicode); empty text becomes NULL."""
    return F.nullif(F.lower(F.trim(F.col(column))), F.lit(""))


def register_wallclock_function(
    spark: SparkSession, name: str = "parse_wallclock_seconds", unit: str = "s"
) -> str:
    """Register the wall-clock parser as a reusable SQL function ``name(text)``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) "
        f"RETURNS TIMESTAMP_NTZ RETURN {wallclock_sql('text', unit)}"
    )
    return name
