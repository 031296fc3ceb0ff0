"""Strict parsing of comma-separated text into typed columns.

Raw drops are headerless and unquoted, so a line is split on every
comma.  Each parser returns NULL for text it does not accept; callers
tell an empty field (NULL on purpose) from a bad one by checking the
trimmed text as well.  Everything stays inside Spark's expression
engine: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional minus sign, then digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A time written yyyy-MM-dd HH:mm:ss, optionally followed by ".0".
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.0)?\z"
BYTE_ORDER_MARK = "\ufeff"


def strip_bom(line: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")


def split_fields(line: Column) -> Column:
    """Split on every comma, keeping empty trailing fields."""
    return F.split(line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """The field at a zero-based position, NULL past the end."""
    return F.get(fields, index)


def _strict_integral(text: Column, type_name: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast(type_name))


def strict_long(text: Column) -> Column:
    """A 64-bit integer from text; blanks around it are ignored.

    NULL for empty, non-numeric or out-of-range text.
    """
    return _strict_integral(text, "bigint")


def strict_int(text: Column) -> Column:
    """A 32-bit integer from text, as ``strict_long``."""
    return _strict_integral(text, "int")


def strict_timestamp(text: Column) -> Column:
    """A zone-less time from ``yyyy-MM-dd HH:mm:ss`` with an optional ``.0``.

    The shape is checked first, then the calendar: impossible dates such
    as 2021-02-30 or month 13 give NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(TIME_TEXT), trimmed.try_cast("timestamp_ntz"))
