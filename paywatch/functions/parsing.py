"""Strict, NULL-on-failure parsers for comma-separated wire records.

Spark's own casts are lenient in places (a double cast accepts ``1d`` or
``inf``, a timestamp pattern accepts five-digit years), so each parser guards
the cast with a pattern that states exactly what the wire format allows.
All of them stay JVM-side and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal or exponent literal, NaN or Infinity, with surrounding blanks.
DOUBLE_PATTERN = r"^\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# An optional sign and digits, with surrounding blanks.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Wire date-time: exactly yyyy-MM-dd HH:mm.
MINUTE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def split_fields(text: Column) -> Column:
    """Split at every comma, keeping empty and trailing empty fields."""
    return F.split(text, ",", -1)


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i``; NULL when the record is shorter."""
    return F.get(fields, i)


def parse_double(text: Column) -> Column:
    """Text to double; overflow gives infinity, anything malformed NULL."""
    return F.when(text.rlike(DOUBLE_PATTERN), F.trim(text).try_cast("double"))


def parse_int(text: Column) -> Column:
    """Text to a 32-bit integer; out of range or malformed gives NULL."""
    return F.when(text.rlike(INT_PATTERN), F.trim(text).try_cast("int"))


def _digits_at(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def parse_minute_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` read as UTC; any other shape or an impossible date gives NULL.

    One shape check, then fixed-position digits: independent of the session
    time zone and far cheaper than a pattern-based parse.
    """
    return F.when(
        text.rlike(MINUTE_PATTERN),
        F.try_make_timestamp(
            _digits_at(text, 1, 4), _digits_at(text, 6, 2), _digits_at(text, 9, 2),
            _digits_at(text, 12, 2), _digits_at(text, 15, 2),
            F.lit(0).cast("decimal(16,6)"), F.lit("UTC")),
    )


def parse_yes(text: Column) -> Column:
    """Exactly ``Y`` is true, any other text false, a missing field NULL."""
    return F.when(text.isNotNull(), text == F.lit("Y"))
