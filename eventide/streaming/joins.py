"""Interval joins of two live streams.

The join condition is the table join's (equal keys, bucketed event time,
``lower <= right_time - left_time <= upper``) plus a band on the guarded
event times of :func:`eventide.streaming.runtime.with_event_time`.  The stream
joins the records that arrived within ``lateness`` of their event time.  For them
the band is implied, so it removes no pair; it lets Spark evict a side's buffered
rows once the watermark has passed them by the band, which bounds join state.
:func:`eventide.streaming.late.late_interval_pairs` gives the pairs of all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.joins import bucketed
from eventide.streaming.late import out_of_bound
from eventide.streaming.runtime import interval_literal, with_event_time


def stream_interval_join(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]],
                         left_time: str, right_time: str, lower: int, upper: int, *,
                         unit: str, left_arrival: str, right_arrival: str,
                         lateness: int) -> DataFrame:
    """Inner interval join of two streams; the sides must not share column names.

    Only records within ``lateness`` take part.
    """
    left = left.where(~out_of_bound(left_time, unit, left_arrival, lateness))
    right = right.where(~out_of_bound(right_time, unit, right_arrival, lateness))
    left = with_event_time(left, left_time, unit, left_arrival, lateness, "_lwm")
    right = with_event_time(right, right_time, unit, right_arrival, lateness, "_rwm")
    left_b, right_b, cond = bucketed(left, right, keys, left_time, right_time,
                                     lower, upper, None)
    band = (F.col("_rwm") >= F.col("_lwm") + interval_literal(lower - lateness, unit)) & \
        (F.col("_rwm") <= F.col("_lwm") + interval_literal(upper + lateness, unit))
    return left_b.join(right_b, cond & band, "inner").drop("_ljb", "_rjb", "_lwm", "_rwm")
