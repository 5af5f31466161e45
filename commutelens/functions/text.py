"""Expressions over raw comma-separated lines.

Delivered files have no quoting, so a line is split at every comma and every
field is kept, empty ones included.  Counts are converted strictly: surrounding
white space is ignored, and anything but ASCII digits with an optional sign
that fits a 64-bit integer becomes null (``''``, ``NA``, ``1.0``, ``1e3``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from commutelens.bands import HEADER_MARK

_COUNT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
_BLANK_PATTERN = r"^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str) -> Column:
    """All comma-separated fields of a line: ``commas + 1`` elements."""
    return F.split(_col(value), ",", -1)


def field_count(value: Column | str) -> Column:
    """Number of fields of a line without materialising them (commas + 1)."""
    v = _col(value)
    return (F.length(v) - F.length(F.replace(v, F.lit(","), F.lit(""))) + 1).cast("int")


def first_field(value: Column | str) -> Column:
    """Text before the first comma, or the whole line if it has none."""
    return F.substring_index(_col(value), ",", 1)


def field(fields: Column | str, position: int) -> Column:
    """Field at a 0-based position, null when the line is shorter."""
    return F.get(_col(fields), position)


def is_header(value: Column | str) -> Column:
    """True when the first field contains ``geocode`` (case-sensitive)."""
    return first_field(value).contains(HEADER_MARK)


def geocode_length(value: Column | str) -> Column:
    """Characters (code points) in the leading geocode field, untrimmed."""
    return F.length(first_field(value))


def strip_carriage_return(value: Column | str) -> Column:
    """Drop one carriage return ending a line written with Windows line ends."""
    return F.regexp_replace(_col(value), r"\r\z", "")


def to_count(text: Column | str) -> Column:
    """Strict integer conversion; null for anything that is not a count.

    One regular expression isolates the optional sign and digits (an empty
    match when the text is not a count), and ``try_cast`` rejects empty text
    and values outside the 64-bit range.
    """
    return F.regexp_extract(_col(text), _COUNT_PATTERN, 1).try_cast("bigint")


def is_blank(text: Column | str) -> Column:
    """True for an empty field or one made only of white space."""
    return _col(text).rlike(_BLANK_PATTERN)
