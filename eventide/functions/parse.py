"""Strict parsing of text fields into typed columns.

Every parser here is a built-in Spark expression (regular expressions plus
``try_cast``), so parsing stays inside whole-stage code generation and never
fails a job on a bad row: a field that does not parse becomes null and the
caller decides whether the row is dropped or quarantined.

Java regular expressions let ``$`` match before a final line break, so the
patterns anchor with ``\\z`` to reject values such as ``"12\\n"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# ASCII digits, optionally a point and one or two digits (a price in cents).
PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"
# A decimal number with optional sign, fraction and exponent, or NaN/Infinity.
DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# Characters up to U+0020 that a JVM-style trim removes from both ends.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text: Column | str) -> Column:
    """``bigint`` of an optional minus sign and ASCII digits; null otherwise.

    Values outside the 64-bit range are null as well.
    """
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def price(text: Column | str) -> Column:
    """``decimal(20,2)`` of a price such as ``12`` or ``12.5``; null otherwise."""
    text = _col(text)
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast("decimal(20,2)"))


def jvm_trim(text: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends, like ``String.trim``."""
    return F.regexp_replace(_col(text), _EDGE_CONTROL, "")


def strict_double(text: Column | str) -> Column:
    """Double of a trimmed decimal literal, ``NaN`` or ``Infinity``; else null."""
    trimmed = jvm_trim(text)
    return F.when(trimmed.rlike(DOUBLE_PATTERN), trimmed.try_cast("double"))


def split_fields(text: Column | str, separator: str) -> Column:
    """Fields of ``text`` split at ``separator`` with trailing empty fields dropped.

    ``separator`` is a single literal character.  An empty text gives one empty
    field, as the JVM's ``String.split`` does.
    """
    text = _col(text)
    quoted = "\\" + separator if not separator.isalnum() else separator
    stripped = F.regexp_replace(text, quoted + r"+\z", "")
    return F.when((stripped == F.lit("")) & (text != F.lit("")),
                  F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, quoted, -1))
