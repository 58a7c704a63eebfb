"""Event-time interval joins on tables.

``interval_join`` pairs every left and right row with equal keys and
``lower <= right_time - left_time <= upper`` (both bounds inclusive, times in
one integer unit).  A plain equi-join on the key would put every row of a hot
key into one task and compare all its pairs; instead the join key gets an
event-time bucket.  The left row keeps its own bucket, the right row is copied
into each left bucket its time range can reach (at most
``ceil((upper - lower) / width) + 1`` copies), so every qualifying pair meets
in exactly one (key, bucket) partition and is produced once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _minus(time: Column, offset: int) -> Column:
    """``time - offset``, stopping at the ends of the 64-bit range."""
    end = -(1 << 63) if offset > 0 else (1 << 63) - 1
    return F.when(time.isNotNull(), F.coalesce(F.try_subtract(time, F.lit(offset)), F.lit(end)))


def bucketed(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]],
              left_time: str, right_time: str, lower: int, upper: int,
              width: int | None) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides with their join buckets, and the full join condition."""
    if upper < lower:
        raise ValueError("upper bound below lower bound")
    width = width or max(upper - lower, 1)
    lt, rt = F.col(left_time), F.col(right_time)
    left_b = left.withColumn("_ljb", F.floor(lt / F.lit(width)))
    right_b = right.withColumn(
        "_rjb", F.explode(F.sequence(F.floor(_minus(rt, upper) / F.lit(width)),
                                     F.floor(_minus(rt, lower) / F.lit(width)))))
    cond = F.col("_ljb") == F.col("_rjb")
    for lk, rk in keys:
        cond = cond & (F.col(lk) == F.col(rk))
    cond = cond & F.try_subtract(rt, lt).between(lower, upper)
    return left_b, right_b, cond


def interval_join(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]],
                  left_time: str, right_time: str, lower: int, upper: int,
                  width: int | None = None) -> DataFrame:
    """Inner interval join; the two sides must not share column names.

    ``keys`` lists (left column, right column) pairs compared with ``=``, so
    null keys never join.  ``width`` is the bucket width in the time unit,
    by default ``upper - lower``.
    """
    left_b, right_b, cond = bucketed(left, right, keys, left_time, right_time,
                                      lower, upper, width)
    return left_b.join(right_b, cond, "inner").drop("_ljb", "_rjb")


def interval_semi_join(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]],
                       left_time: str, right_time: str, lower: int, upper: int,
                       width: int | None = None, anti: bool = False) -> DataFrame:
    """Left rows with at least one (or, with ``anti``, no) interval partner."""
    left_b, right_b, cond = bucketed(left, right, keys, left_time, right_time,
                                      lower, upper, width)
    # Each left row has a single bucket, the one every partner is copied to,
    # so one semi (or anti) join decides it.
    how = "left_anti" if anti else "left_semi"
    return left_b.join(right_b, cond, how).drop("_ljb")
