"""Tumbling event-time windows and late-row tagging.

Windows are epoch-aligned and half-open, ``[start, start + size)``, on integer
epoch times.  A row is *late* when its window has already closed on arrival:
the window's end is at most the largest event time among rows that arrived
before it (all keys share that progress marker, and the first row is never
late).  Late rows leave the windowed result and go to a side output instead of
silently disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import max_before


def window_start(t: Column | str, size: int) -> Column:
    """Start of the tumbling window of width ``size`` holding time ``t``."""
    t = F.col(t) if isinstance(t, str) else t
    return t - F.pmod(t, F.lit(size))


def tag_late(df: DataFrame, time_col: str, size: int, order: list[str],
             chunk: str, out: str = "late") -> DataFrame:
    """Add boolean ``out``: the row's window closed before it arrived.

    ``order`` is the arrival order (a total order); ``chunk`` a column that
    never decreases along it, such as the arrival minute.  The running maximum
    is computed per chunk and carried across chunks, so no task holds the
    whole stream.
    """
    seen = max_before(df, [], order, chunk, F.col(time_col), "_seen")
    end = window_start(time_col, size) + F.lit(size)
    return seen.withColumn(out, F.coalesce(end <= F.col("_seen"), F.lit(False))) \
        .drop("_seen")
