"""Text functions: tokenizing lines and rendering values as text.

Tokenizing follows the classic JVM ``String.split(" ")`` rule that line-based
word counts are written against: split at every single space and nowhere else,
keep empty tokens before or between spaces, drop trailing empty tokens.  Spark's
own ``split`` keeps trailing empty tokens, so the trailing spaces are removed
first; a line of spaces only then yields no token at all.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ship_package


def tokens(line: Column | str) -> Column:
    """Array of the space-separated tokens of ``line``.

    ``""`` gives ``[""]``, ``"  "`` gives ``[]``, ``"a  b "`` gives
    ``["a", "", "b"]``; tabs and other white space stay inside tokens.
    """
    line = F.col(line) if isinstance(line, str) else line
    # rtrim removes trailing U+0020 only, leaving tabs in place.
    trimmed = F.rtrim(line)
    return F.when((trimmed == F.lit("")) & (line != F.lit("")),
                  F.array().cast(T.ArrayType(T.StringType()))) \
        .otherwise(F.split(trimmed, " ", -1))


def java_double_text(value: float | None) -> str | None:
    """Render a double the way the JVM prints it, with shortest digits.

    The digits are the shortest decimal that reads back to the same double
    (Python's ``repr``).  Plain notation with at least one fractional digit is
    used for magnitudes in [1e-3, 1e7), ``d.dddE<n>`` otherwise; NaN and the
    infinities print as ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    if value is None:
        return None
    v = float(value)
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, v) < 0 else ""
    m = abs(v)
    if m == 0.0:
        return sign + "0.0"
    text = repr(m)
    if "e" in text:
        mantissa, exp_text = text.split("e")
        exp = int(exp_text)
    else:
        mantissa, exp = text, 0
    int_part, _, frac_part = mantissa.partition(".")
    digits = int_part + frac_part
    exp10 = exp + len(int_part) - 1
    stripped = digits.lstrip("0")
    exp10 -= len(digits) - len(stripped)
    digits = stripped.rstrip("0") or "0"
    if 1e-3 <= m < 1e7:
        if exp10 >= 0:
            whole = digits[: exp10 + 1].ljust(exp10 + 1, "0")
            frac = digits[exp10 + 1:] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp10 - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


@F.pandas_udf(T.StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    # Arrow hands nulls over as NaN; double_text masks them afterwards.
    return pd.Series([java_double_text(v) for v in values.tolist()], dtype=object)


def double_text(value: Column | str, null_text: str | None = None) -> Column:
    """Column rendering of doubles with :func:`java_double_text`.

    Nulls stay null unless ``null_text`` is given.  The rendering runs in an
    Arrow-batched pandas UDF because no built-in Spark expression prints the
    shortest round-trip digits on every JVM.
    """
    ship_package()
    value = F.col(value) if isinstance(value, str) else value
    nulls_aware = F.when(value.isNull(), F.lit(None).cast("string")) \
        .otherwise(_double_text_udf(value.cast("double")))
    if null_text is not None:
        return F.coalesce(nulls_aware, F.lit(null_text))
    return nulls_aware


def text_or_null(value: Column | str) -> Column:
    """A string column with nulls written as the word ``null``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.cast("string"), F.lit("null"))


def record_text(name: str, *fields: Column) -> Column:
    """Render ``Name(f1,f2,...)``, the text form of a typed record."""
    return F.concat(F.lit(name + "("), F.concat_ws(",", *fields), F.lit(")"))
